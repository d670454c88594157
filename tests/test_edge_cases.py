"""Edge cases of typing, masking, survivors and quality rules on rows built by
the tests, plus invariants on the odd-data tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators import conform, model, quality
from skyledger.operators.model import DuplicateCodeError
from skyledger.plans import quality_jobs, reports
from skyledger.plans.model import FlightModel
from skyledger.sources.tables import read_table

RAW_SCHEMA = (
    "source_file string, airline string, flight_no string, auth_code string, line_type string, origin string, "
    "dest string, sched_dep string, actual_dep string, sched_arr string, actual_arr string, status string, "
    "reason_code string, ingested_at timestamp"
)
LOADED = dt.datetime(2026, 2, 1, 12, 0)


def raw(spark, rows):
    """Raw flight rows made up for the tests: a default leg, overridden per row."""
    full = []
    for r in rows:
        base = dict(source_file="vra_2026_01.csv", airline="AAA", flight_no="0001", auth_code="0", line_type="N",
                    origin="SBGR", dest="SBRJ", sched_dep="2026-01-10 10:00:00", actual_dep="2026-01-10 10:05:00",
                    sched_arr="2026-01-10 11:00:00", actual_arr="2026-01-10 11:02:00", status="REALIZADO",
                    reason_code="N/A", ingested_at=LOADED)
        base.update(r)
        full.append(tuple(base[k] for k in base))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_time_text_shapes(spark):
    cases = {
        "null": None,
        "01/03/2026 10:00": None,
        "2026-02-30 10:00:00": None,
        "2026-1-5": None,
        "2026-01-05 10": None,
        "2026-01-05 10:00:00Z": None,
        "2026-03": dt.datetime(2026, 3, 1),
        "2026": dt.datetime(2026, 1, 1),
        " 2026-01-05 10:00:00 ": dt.datetime(2026, 1, 5, 10),
        "2026-01-05T10:00": dt.datetime(2026, 1, 5, 10),
        "2026-01-05 10:00:00.123456789": dt.datetime(2026, 1, 5, 10, 0, 0, 123456),
    }
    df = raw(spark, [{"sched_dep": k} for k in cases])
    got = conform.silver_flights(df).select("sched_dep").collect()
    assert [r.sched_dep for r in got] == list(cases.values())


def test_whole_minute_delays_truncate_toward_zero(spark):
    df = raw(spark, [
        {"actual_dep": "2026-01-10 10:15:59"},
        {"actual_dep": "2026-01-10 10:00:30"},
        {"actual_dep": "2026-01-10 09:58:30"},
    ])
    silver = conform.silver_flights(df)
    assert [r.dep_delay_min for r in silver.collect()] == [15, 0, -1]
    flags = model.outcome_flags(silver).select("dep_on_time").collect()
    assert [r.dep_on_time for r in flags] == [True, True, True]


def test_decimal_comma_altitudes(spark):
    df = spark.createDataFrame([("193,0",), ("1.234,5",), (None,), ("abc",)], "altitude string")
    from skyledger.functions import decimal_comma

    assert [r[0] for r in df.select(decimal_comma("altitude")).collect()] == [193.0, None, None, None]


def test_one_implausible_delay_masks_all_metrics(spark):
    df = raw(spark, [{"actual_dep": "2026-01-10 10:05:00", "actual_arr": "2026-01-11 11:01:00"}])
    legs = model.outcome_flags(model.mask_implausible(conform.silver_flights(df))).first()
    assert legs.delay_out_of_range is True
    assert (legs.dep_delay_min, legs.arr_delay_min, legs.recovered_min) == (None, None, None)
    assert (legs.dep_on_time, legs.arr_on_time) == (None, None)


def _registries(spark):
    # Made-up registries: an active and an inactive row share code ZZZ.
    national = spark.createDataFrame(
        [("A LINHAS", "ZZZ", "ZZ", "REGULAR", "X", "SP", "INATIVA"), ("Z LINHAS", "ZZZ", "ZZ", "REGULAR", "X", "SP", "ATIVA"),
         ("AAA AEREA", "AAA", "AA", "REGULAR", "X", "SP", "ATIVA")],
        "legal_name string, icao string, iata_code string, service string, city string, state string, status string",
    )
    foreign = national.limit(0)
    codes = spark.createDataFrame(
        [("auth_code", "0", "Regular"), ("line_type", "N", "Domestica")], "domain string, code string, description string"
    )
    return national, foreign, codes


def test_active_row_survives_and_unknown_airlines_fall_back(spark):
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    assert {r.icao: r.legal_name for r in survivors.collect()} == {"ZZZ": "Z LINHAS", "AAA": "AAA AEREA"}
    df = raw(spark, [{"airline": None}, {"airline": "QQQ", "flight_no": "0002"}, {"airline": "ZZZ", "flight_no": "0003"}])
    fact = model.flight_fact(conform.silver_flights(df), survivors, codes)
    names = {r.flight_no: r.airline_name for r in fact.collect()}
    assert names == {"0001": None, "0002": "COMPANHIA NAO CADASTRADA (QQQ)", "0003": "Z LINHAS"}


def test_copies_differing_in_file_or_reason_make_one_fact_row(spark):
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    df = raw(spark, [{}, {"source_file": "vra_2026_02.csv", "reason_code": "XO"}, {"actual_dep": "2026-01-10 10:05:00.000"}])
    assert model.flight_fact(conform.silver_flights(df), survivors, codes).count() == 1


def test_repeated_code_seed_is_refused(spark):
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    with pytest.raises(DuplicateCodeError):
        model.flight_fact(conform.silver_flights(raw(spark, [{}])), survivors, codes.unionByName(codes))


def test_rules_on_boundary_rows(spark):
    national, foreign, _ = _registries(spark)
    airports = spark.createDataFrame([("SBGR",), ("SBRJ",)], "icao string")
    df = raw(spark, [
        {"flight_no": "eq", "actual_arr": "2026-01-10 10:05:00"},
        {"flight_no": "nullstatus", "status": None},
        {"flight_no": "clean"},
    ])
    flagged = quality.reference_flags(conform.silver_flights(df), airports, national, foreign)
    quarantined = {r.flight_no: r.quarantine_reasons for r in quality.quarantine(flagged).collect()}
    assert quarantined == {
        "eq": "chegada_real_depois_da_partida_real",
        "nullstatus": "situacao_voo_conhecida",
    }
    metrics = {r.rule: (r.passed, r.failed) for r in quality.expectation_metrics(flagged).collect()}
    assert metrics["situacao_voo_conhecida"] == (2, 1)
    assert all(p + f == 3 for p, f in metrics.values())


def test_empty_input_gives_zero_counts_and_full_schemas(spark):
    national, foreign, codes = _registries(spark)
    empty = raw(spark, []).limit(0)
    silver = conform.silver_flights(empty)
    flagged = quality.reference_flags(silver, spark.createDataFrame([("SBGR",)], "icao string"), national, foreign)
    metrics = quality.expectation_metrics(flagged).collect()
    assert len(metrics) == 9 and all(r.passed == 0 and r.failed == 0 for r in metrics)
    assert quality.quarantine(flagged).count() == 0
    fact = model.flight_fact(silver, model.airline_survivors(conform.silver_airlines(national, foreign)), codes)
    assert fact.count() == 0 and len(fact.columns) == 31
    assert len(quality.quarantine(flagged).columns) == 31


def test_odd_tables_keep_invariants(spark, odd_dir):
    flagged = FlightModel(spark, odd_dir).flagged_flights
    rows = read_table(spark, odd_dir, "flight_legs").count()
    assert flagged.count() == rows
    metrics = quality_jobs.flight_expectation_metrics(spark, odd_dir).collect()
    assert all(r.passed + r.failed == rows for r in metrics)
    counts = {r.reasons: r.rows for r in quality_jobs.quarantine_reason_counts(spark, odd_dir).collect() if r.kind == "rule"}
    assert counts == {r.rule: r.failed for r in metrics if r.failed}


def test_odd_code_seed_repeat_stops_the_fact(spark, odd_dir):
    with pytest.raises(DuplicateCodeError):
        reports.delay_by_hour(spark, odd_dir).collect()
