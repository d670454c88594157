"""Raw files load exactly, however they are named and split."""

from __future__ import annotations

import pytest

from skyledger.config import FLIGHT_FILE_HEADERS
from skyledger.operators import network

NAMES = [name for name, _ in FLIGHT_FILE_HEADERS]
HEADER = ";".join(NAMES)


def _write(path, rows, header=HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["Updated: 2026-01-01", *([header] if header else []), *rows]) + "\n", encoding="utf-8")
    return str(path)


def _row(value: str, fields: int = len(NAMES)) -> str:
    return ";".join([value] * fields)


@pytest.fixture
def small_splits(spark):
    """Files cut into many splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_long_chain_of_airports_is_one_component(spark):
    links = spark.createDataFrame([(f"A{i:03}", f"A{i + 1:03}", 1) for i in range(40)], "src string, dst string, w long")
    rows = network.connected_components(links).collect()
    assert len(rows) == 41 and {(r.component_id, r.component_size) for r in rows} == {("A000", 41)}
