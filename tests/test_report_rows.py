"""Reports over a few legs whose results are worked out by hand."""

from __future__ import annotations

import pytest

from skyledger.operators import punctuality as P

SCHEMA = (
    "airline string, route_icao string, route_municipalities string, is_completed boolean, is_cancelled boolean, "
    "dep_delay_min int, arr_delay_min int, dep_on_time boolean, arr_on_time boolean"
)


@pytest.fixture(scope="module")
def legs(spark):
    """Made up for the test: one airline flies on time, late and not at all."""
    return spark.createDataFrame(
        [
            ("AAA", "SBGR - SBSP", "A - B", True, False, 10, 20, True, False),
            ("AAA", "SBGR - SBSP", "A - B", True, False, -5, 0, True, True),
            ("AAA", "SBGR - SBSP", "A - B", False, True, None, None, None, None),
            ("BBB", "SBSP - SBGR", "B - A", True, False, 30, 40, False, False),
        ],
        SCHEMA,
    )


def test_airline_measures(legs):
    found = {r.airline: tuple(r)[1:] for r in P.punctuality_by(legs, ["airline"]).collect()}
    assert found == {
        "AAA": (3, 2, 1, pytest.approx(1 / 3), 2.5, 10.0, 1.0, 0.5),
        "BBB": (1, 1, 0, 0.0, 30.0, 40.0, 0.0, 0.0),
    }


def test_worst_routes_need_enough_measured_legs(legs):
    assert [tuple(r) for r in P.worst_routes(legs, k=5, min_legs=2).collect()] == [(1, "SBGR - SBSP", "A - B", 3, 2, 10.0)]
    assert [r.route_icao for r in P.worst_routes(legs, k=1, min_legs=1).collect()] == ["SBSP - SBGR"]


def test_early_legs_fall_into_buckets_below_zero(legs):
    found = {(r.kind, r.bucket_start): (r.legs, r.share) for r in P.delay_histogram(legs).collect()}
    third = (1, pytest.approx(1 / 3))
    assert found == {key: third for key in [("dep", -15), ("dep", 0), ("dep", 30), ("arr", 0), ("arr", 15), ("arr", 30)]}
