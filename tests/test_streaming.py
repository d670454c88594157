"""Streaming sinks: keyed merge, idempotent replay and restart, on deliveries
built by the tests."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import time

from pyspark.sql import functions as F

from skyledger.config import FLIGHT_FILE_HEADERS
from skyledger.operators import conform, model
from skyledger.streaming import deliveries
from skyledger.streaming.deliveries import FactUpsert, delivery_stream, run_until_caught_up
from skyledger.streaming.file_ingest import FileIngest, landed_files
from tests.test_edge_cases import _registries, raw


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")


def _sink(spark):
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    return FactUpsert(folder(), survivors, codes)


def test_fact_upsert_merges_by_key_and_replays_idempotently(spark):
    sink = _sink(spark)
    first = raw(spark, [{"flight_no": "0001"}, {"flight_no": "0002"}, {"flight_no": "0002"}])
    # The second delivery repeats leg 0002 (another file, another reason code) and adds 0003.
    second = raw(spark, [{"flight_no": "0002", "source_file": "vra_2026_02.csv", "reason_code": "XO"},
                         {"flight_no": "0003", "sched_dep": "null"}])
    sink(first, 0)
    sink(second, 1)
    national, foreign, codes = _registries(spark)
    survivors = model.airline_survivors(conform.silver_airlines(national, foreign))
    schema = model.flight_fact(conform.silver_flights(first), survivors, codes).schema
    fact = sink.fact(spark, schema)
    assert sorted(r.flight_no for r in fact.collect()) == ["0001", "0002", "0003"]
    sink(second, 1)
    assert sorted(r.flight_no for r in sink.fact(spark, schema).collect()) == ["0001", "0002", "0003"]
    hourly = {r.window_start: r.legs for r in sink.hourly(spark).collect()}
    assert sum(hourly.values()) == 2


def test_a_delivery_reads_the_stored_legs_once(spark, monkeypatch):
    sink, read = _sink(spark), spark.sparkContext.accumulator(0)
    stored = deliveries._read_or_none

    def seen(_flight_no):
        read.add(1)
        return True

    def counted(*args):
        table = stored(*args)
        return None if table is None else table.where(F.udf(seen, "boolean")("flight_no"))

    monkeypatch.setattr(deliveries, "_read_or_none", counted)
    sink(raw(spark, [{"flight_no": f"{i:04d}"} for i in range(5)]), 0)
    sink(raw(spark, [{"flight_no": "0004"}, {"flight_no": "0005"}]), 1)
    assert read.value == 5
    assert spark.read.parquet(sink.fact_path).count() == 6


def _generated_code(df) -> set[str]:
    """The classes that Spark generates for ``df``."""
    spark, out = df.sparkSession, io.StringIO()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(out):
            df.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return {part.partition("\n== Subtree")[0] for part in out.getvalue().split("Generated code:")[1:]}


def test_later_batches_run_code_compiled_before(spark, monkeypatch):
    write, codes = deliveries._write_batch, []

    def seen(df, path, batch_id, *args):
        if path.endswith("/fact"):
            codes.append(_generated_code(df))
        write(df, path, batch_id, *args)

    monkeypatch.setattr(deliveries, "_write_batch", seen)
    sink = _sink(spark)
    for batch_id in range(3):
        sink(raw(spark, [{"flight_no": f"{batch_id:04d}"}]), batch_id)
    formatting = [{code for code in batch if "TimestampFormatter" in code} for batch in codes]
    assert formatting[2] and formatting[2] <= formatting[1]


def test_a_replayed_batch_leaves_nothing_of_its_first_run(spark):
    sink = _sink(spark)
    sink(raw(spark, [{"flight_no": "0001"}, {"flight_no": "0002", "sched_dep": "null"}]), 0)
    sink(raw(spark, [{"flight_no": "0001"}]), 0)
    assert [r.flight_no for r in spark.read.parquet(sink.fact_path).collect()] == ["0001"]


def test_stream_restart_resumes_without_repeats(spark):
    landing, checkpoint = folder(), folder()
    sink = _sink(spark)
    schema = raw(spark, []).schema
    landed = [raw(spark, [{"flight_no": f"{i:04d}"}]) for i in range(4)]
    now = time.time() - 1000
    for i, d in enumerate(landed[:2]):
        path = f"{landing}/d{i}"
        d.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (now + i, now + i))
    def stream():
        return delivery_stream(spark, f"{landing}/*", schema)

    run_until_caught_up(stream(), sink, checkpoint)
    for i, d in enumerate(landed[2:], start=2):
        d.coalesce(1).write.parquet(f"{landing}/d{i}")
    run_until_caught_up(stream(), sink, checkpoint)
    facts = spark.read.parquet(sink.fact_path)
    assert sorted(r.flight_no for r in facts.collect()) == ["0000", "0001", "0002", "0003"]
    assert facts.select("batch_id").distinct().count() == 4


def test_file_ingest_skips_a_file_landing_again(spark):
    landing, checkpoint, table = folder(), folder(), folder() + "/bronze"
    header = ";".join(h for h, _ in FLIGHT_FILE_HEADERS)

    def land(name, rows):
        # Made-up monthly file.
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("﻿Atualizado em: x\n" + header + "\n" + "".join(";".join([r] + ["1"] * 11) + "\n" for r in rows))

    sink = FileIngest(table)
    land("vra_2026_01.csv", ["AAA", "BBB"])
    run_until_caught_up(landed_files(spark, landing), sink, checkpoint)
    land("vra_2026_02.csv", ["CCC"])
    run_until_caught_up(landed_files(spark, landing), sink, checkpoint)
    os.remove(os.path.join(landing, "vra_2026_01.csv"))
    land("vra_2026_01.csv", ["ZZZ"])
    run_until_caught_up(landed_files(spark, landing), sink, checkpoint)
    assert sorted(r.airline for r in sink.table(spark).collect()) == ["AAA", "BBB", "CCC"]
