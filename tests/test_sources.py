"""Raw file readers, versioned tables, documented publishing and month
partitions, on small files and rows built by the tests."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.config import FLIGHT_FILE_HEADERS
from skyledger.operators.governance import documentation_coverage
from skyledger.plans.model import FlightModel
from skyledger.plans.publish_jobs import PUBLISHED_TABLES, published_catalog_export
from skyledger.sources import  partitioned

HEADER = ";".join(h for h, _ in FLIGHT_FILE_HEADERS)


def write(path: str, text: str, encoding: str = "utf-8", newline: str = "\n") -> str:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def row(*values: str) -> str:
    return ";".join(values)


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-files-", dir="/tmp")


def test_month_partitions_replace_one_month_only(spark):
    path = folder() + "/wide"
    df = spark.createDataFrame(
        [(1, "2026-01-01"), (2, "2026-01-01"), (3, "2026-02-01"), (4, None)], "x int, m string"
    ).select("x", F.col("m").cast("timestamp_ntz").alias("month_ref"))
    partitioned.write_by_month(df, path)
    assert sum(name.startswith("month_ref=") for name in os.listdir(path)) == 3
    partitioned.replace_months(df.where("x = 3").withColumn("x", F.lit(30)), path)
    table = partitioned.read_months(spark, path, df.schema)
    assert sorted(r.x for r in table.collect()) == [1, 2, 4, 30]
    january = partitioned.read_month(spark, path, df.schema, "2026-01-01")
    assert sorted(r.x for r in january.collect()) == [1, 2]
    assert [r.x for r in partitioned.read_month(spark, path, df.schema, None).collect()] == [4]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        january.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(month_ref" in out.getvalue()


def test_published_tables_are_documented_in_the_catalog(spark, small_dir):
    export = published_catalog_export(spark, small_dir)
    rows = export.collect()
    model = FlightModel(spark, small_dir)
    for name, (step, _) in PUBLISHED_TABLES.items():
        own = sorted((r for r in rows if f"{r.table_schema}.{r.table_name}" == name), key=lambda r: r.ordinal_position)
        assert [(r.column_name, r.data_type) for r in own] == getattr(model, step).dtypes
        assert all(r.comment.strip() and r.table_comment.strip() and r.tags == {"layer": name.split(".")[0], "domain": "aviation"} for r in own)
    coverage = documentation_coverage(export.withColumn("table_catalog", F.lit("flightops"))).collect()
    assert len(coverage) == len(PUBLISHED_TABLES) and {r.pct_documented for r in coverage} == {100.0}
