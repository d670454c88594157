"""Clocks, rotations and service periods: reference SQL on whole tables, and
plain Python versions on the same legs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from skyledger.config import LEG_KEY
from skyledger.operators import service
from skyledger.operators.rotations import delay_propagation, with_inbound
from skyledger.plans import operations_jobs as J
from skyledger.plans import operations_sql as S
from tests.compare import assert_same_rows

CASES = [
    (J.flight_utc_times, S.FLIGHT_UTC_TIMES_SQL),
    (J.route_service_periods, S.ROUTE_SERVICE_PERIODS_SQL),
    (J.airport_disruption_days, S.AIRPORT_DISRUPTION_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, medium_dir, duck_medium, job, sql):
    assert_same_rows(job(spark, medium_dir), duck_medium, sql)


def test_utc_times_do_not_depend_on_the_session_zone(spark, small_dir):
    def seconds():
        rows = J.flight_utc_times(spark, small_dir).selectExpr("sum(unix_micros(sched_dep_utc))", "sum(actual_block_min)", "count(sched_arr_utc)")
        return tuple(rows.first())

    want = seconds()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert seconds() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _at(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(f"2026-03-{text}")


LEG = "airline string, flight_no string, auth_code string, line_type string, origin string, dest string, sched_dep timestamp_ntz, " \
      "actual_dep timestamp_ntz, sched_arr timestamp_ntz, actual_arr timestamp_ntz, status string"


def _leg(origin, dest, dep, arr, *more, flight_no="0001"):
    return ("AAA", flight_no, "0", "N", origin, dest, _at(dep), None, _at(arr), None, "REALIZADO", *more)


def test_delays_cascade_along_an_aircraft(spark):
    rows = [  # dep_delay, arr_delay
        _leg("A", "B", "01 08:00", "01 09:00", 0, 50, "PR-1"),
        _leg("B", "C", "01 09:30", "01 10:30", 60, 45, "PR-1"),  # ready at 10:20, 50 minutes late
        _leg("C", "A", "01 11:00", "01 12:00", 5, 0, "PR-1"),  # ready at 11:45, but only 5 minutes late
        _leg("A", "B", "01 14:00", "01 15:00", 30, 90, "PR-1"),  # ready long before
        _leg("C", "A", "01 15:30", "01 16:30", 99, None, "PR-1"),  # wasn't at C
        _leg("A", "C", "01 16:40", "01 17:30", 99, 0, "PR-1"),  # unknown arrival
        _leg("B", "A", "01 09:10", "01 10:00", 70, 0, "PR-2"),
    ]
    legs = spark.createDataFrame(rows, f"{LEG}, dep_delay_min int, arr_delay_min int, registration string")
    found = delay_propagation(legs.withColumn("sched_dep_utc", legs.sched_dep)).orderBy("registration", "sched_dep").collect()
    assert [(r.connected, r.knock_on_min, r.cascade_depth) for r in found] == [
        (False, 0, 0), (True, 50, 1), (True, 5, 2), (True, 0, 0), (False, 0, 0), (True, 0, 0), (False, 0, 0),
    ]


def test_propagation_over_whole_tables(spark, small_dir):
    found = J.aircraft_delay_propagation(spark, small_dir).collect()
    fact = J.FlightModel(spark, small_dir).flight_fact.where("is_completed").collect()
    assigned = defaultdict(list)
    for r in J.FlightModel(spark, small_dir).raw.aircraft_assignments.collect():
        assigned[r.airline, r.flight_no, r.origin, r.sched_dep].append((r.assigned_at, r.assignment_id, r.registration))
    offsets = defaultdict(list)
    for r in J.FlightModel(spark, small_dir).raw.airport_clock_offsets.collect():
        offsets[r.icao].append((r.valid_from, r.utc_offset_min))
    chains = defaultdict(list)
    for r in fact:
        rows = assigned.get((r.airline, r.flight_no, r.origin, str(r.sched_dep)))
        valid = [x for x in offsets.get(r.origin, []) if r.sched_dep and x[0] <= r.sched_dep.date()]
        if rows and valid and max(rows)[2]:
            chains[max(rows)[2]].append((r.sched_dep - dt.timedelta(minutes=max(valid)[1]), r))
    want = {}
    for registration, legs in chains.items():
        legs.sort(key=lambda x: (x[0], *((x[1][c] is not None, str(x[1][c])) for c in LEG_KEY)))
        before, depth = None, 0
        for _, leg in legs:
            connected = before is not None and before.dest == leg.origin
            late = 0
            if connected and None not in (before.sched_arr, before.arr_delay_min, leg.dep_delay_min):
                ready = before.sched_arr + dt.timedelta(minutes=before.arr_delay_min + 30)
                late = max(0, min(int((ready - leg.sched_dep).total_seconds() / 60), leg.dep_delay_min))
            depth = depth + 1 if late else 0
            want[tuple(leg[c] for c in LEG_KEY)] = (registration, leg.dep_delay_min, connected, late, depth)
            before = leg
    assert len(found) == len(want) > 1000
    assert {tuple(r[c] for c in LEG_KEY): tuple(r)[len(LEG_KEY):] for r in found} == want
    assert max(r.cascade_depth for r in found) > 0  # the smallest table has no longer cascade


def _plain_inbounds(legs: list) -> list[tuple]:
    arrivals, out = defaultdict(list), []
    for leg in legs:
        arrivals[leg.airline, leg.flight_no, leg.dest].append(leg)
    for leg in legs:
        if leg.sched_dep is None or not (leg.airline and leg.flight_no and leg.origin):
            continue
        near = [
            x for x in arrivals.get((leg.airline, leg.flight_no, leg.origin), [])
            if x is not leg and x.sched_arr and dt.timedelta(0) <= leg.sched_dep - x.sched_arr <= dt.timedelta(minutes=720)
        ]
        if near:
            best = max(near, key=lambda x: (x.sched_arr, x.arr_delay_min is not None, x.arr_delay_min or 0))
            out.append((leg.origin, leg.dep_on_time, best.arr_on_time))
    return sorted(out, key=str)


def test_inbound_is_the_last_other_arrival_in_range(spark):
    rows = [
        _leg("A", "B", "01 08:00", "01 09:00", 20, False, True),
        _leg("A", "B", "01 07:00", "01 09:00", None, None, True),
        _leg("B", "C", "01 21:00", "01 22:00", 0, True, False),  # 720 minutes later
        _leg("B", "D", "01 21:01", "01 22:00", 0, True, False),  # 721
        _leg("B", "E", "01 09:00", "01 22:00", 0, True, None),  # at once
        _leg("F", "F", "02 10:00", "02 09:00", 0, True, True),  # would find itself
        _leg("F", "F", "02 10:00", "02 08:00", 30, False, True),
        _leg(None, "", "02 10:00", "02 08:00", 30, False, True),
        _leg("", None, "02 11:00", "02 12:00", 30, False, True),
        _leg("C", "B", "01 09:30", None, None, None, True, flight_no=None),
    ]
    legs = spark.createDataFrame(rows, f"{LEG}, arr_delay_min int, arr_on_time boolean, dep_on_time boolean")
    found = sorted(map(tuple, with_inbound(legs).collect()), key=str)
    assert found == _plain_inbounds(legs.collect()) == sorted([("B", False, False), ("B", None, False), ("F", True, False), ("F", True, True)], key=str)


def test_turnarounds_over_whole_tables(spark, small_dir):
    from skyledger.operators import conform, model

    raw = J.FlightModel(spark, small_dir).raw
    typed = conform.silver_flights(raw.flight_legs.unionByName(raw.multistop_legs))
    legs = model.outcome_flags(model.mask_implausible(conform.delay_metrics(model.distinct_legs(typed)))).collect()
    want = defaultdict(list)
    for origin, on_time, inbound in _plain_inbounds(legs):
        want[origin].append((on_time, inbound))

    def rate(rows, inbound=(None, True, False)):
        known = [x for x, y in rows if x is not None and y in inbound]
        return round(sum(known) / len(known), 9) if known else None

    found = J.airport_turnaround_punctuality(spark, small_dir).collect()
    got = {r[0]: (r[1], r[2], *(None if x is None else round(x, 9) for x in r[3:])) for r in found}
    assert got == {o: (len(v), sum(y is False for _, y in v), rate(v), rate(v, (False,)), rate(v, (True,))) for o, v in want.items()}
    assert len(found) > 5


def test_periods_and_disruptions_on_few_days(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    flown = spark.createDataFrame([("A", "R", day(n)) for n in (0, 0, 30, 61, 62)] + [(None, "R", day(0))], "airline string, route string, sched_dep_date date")
    assert sorted(map(tuple, service.service_periods(flown).collect())) == [
        ("A", "R", 1, day(0), day(30), 2, 3, None), ("A", "R", 2, day(61), day(62), 2, 2, 31),
    ]
    counts = {0: (10, 1), 28: (10, 3), 29: (10, 7), 58: (10, 9)}  # the usual level of day 29 is day 28 alone
    rows = [("A", day(n), i < bad, None) for n, (legs, bad) in counts.items() for i in range(legs)]
    legs = spark.createDataFrame(rows, "origin string, sched_dep_date date, is_cancelled boolean, dep_delay_min int")
    assert sorted(map(tuple, service.disruption_days(legs).collect())) == [("A", day(28), 10, 3, 10, 1), ("A", day(29), 10, 7, 10, 3)]
