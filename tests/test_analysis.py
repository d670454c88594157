"""Graph, sketch and model jobs checked against brute-force computations on
the same data (exact answers computed in pandas/numpy from collected inputs)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from skyledger.operators import network as N
from skyledger.operators import risk as RK
from skyledger.plans import analysis_jobs as A
from skyledger.plans.model import FlightModel


@pytest.fixture(scope="module")
def legs(spark, medium_dir) -> pd.DataFrame:
    cols = ["airline", "flight_no", "origin", "dest", "route_icao", "dep_delay_min"]
    return FlightModel(spark, medium_dir).report_input().select(*cols).toPandas()


def _links(legs: pd.DataFrame) -> pd.DataFrame:
    ok = legs.origin.notna() & (legs.origin != "") & legs.dest.notna() & (legs.dest != "")
    return legs[ok].groupby(["origin", "dest"]).size().rename("w").reset_index()


def test_components_match_union_find(spark, medium_dir, legs):
    links = _links(legs)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in zip(links.origin, links.dest):
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.airport_icao: (r.component_id, r.component_size) for r in A.route_network_components(spark, medium_dir).collect()}
    assert got == want


def test_components_on_small_made_up_graph(spark):
    # Made-up links: two islands and a self-loop.
    links = spark.createDataFrame(
        [("B", "C", 1), ("C", "D", 2), ("X", "Y", 1), ("Z", "Z", 3)], "src string, dst string, w long"
    )
    got = {r.airport_icao: (r.component_id, r.component_size) for r in N.connected_components(links).collect()}
    assert got == {"B": ("B", 3), "C": ("B", 3), "D": ("B", 3), "X": ("X", 2), "Y": ("X", 2), "Z": ("Z", 1)}


def test_hub_scores_match_dense_power_iteration(spark, medium_dir, legs):
    links = _links(legs)
    nodes = sorted(set(links.origin) | set(links.dest))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = links.groupby("origin").w.sum()
    P = np.zeros((n, n))
    for o, d, w in zip(links.origin, links.dest, links.w):
        P[idx[o], idx[d]] += w / out[o]
    dangling = np.array([node not in out.index for node in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (r @ P + r[dangling].sum() / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    got = A.airport_hub_rank(spark, medium_dir).toPandas().set_index("airport_icao")
    assert len(got) == n
    for node, i in idx.items():
        assert math.isclose(got.hub_score[node], r[i], rel_tol=1e-6)
    order = sorted(nodes, key=lambda x: (-r[idx[x]], x))
    assert [got.hub_rank[x] for x in order[:20]] == list(range(1, 21))


def test_quantiles_within_rank_error(spark, medium_dir, legs):
    got = A.approx_delay_quantiles_by_airline(spark, medium_dir).toPandas()
    measured = legs[legs.airline.notna() & legs.dep_delay_min.notna()]
    for row in got.itertuples():
        values = np.sort(measured[measured.airline == row.airline].dep_delay_min.to_numpy())
        assert row.measured == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(values)
            assert (values <= v).sum() >= (q - 0.01) * len(values)
            assert (values < v).sum() <= (q + 0.01) * len(values)


def test_distinct_flight_numbers_within_five_percent(spark, medium_dir):
    silver = FlightModel(spark, medium_dir).silver_flights.select("airline", "flight_no").toPandas()
    exact = silver[silver.airline.notna()].groupby("airline").flight_no.nunique()
    legs = silver[silver.airline.notna()].groupby("airline").size()
    got = A.approx_distinct_flights_by_airline(spark, medium_dir).toPandas().set_index("airline")
    assert set(got.index) == set(exact.index)
    for airline, est in got.flight_numbers.items():
        assert abs(est - exact[airline]) <= 0.05 * exact[airline]
        assert got.legs[airline] == legs[airline]


def test_top_routes_meet_the_bounds(spark, medium_dir, legs):
    total = len(legs)
    counts = legs[legs.route_icao.notna()].groupby("route_icao").size()
    got = A.approx_top_routes(spark, medium_dir).toPandas().set_index("route_icao").legs
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert not set(counts[counts < 0.009 * total].index) & set(got.index)
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * total


def test_risk_model_beats_the_airline_hour_baseline(spark, medium_dir):
    features = RK.schedule_features(FlightModel(spark, medium_dir).report_input()).checkpoint(eager=True)
    train, test = RK.split_by_date(features, "2026-05-01")
    model = RK.fit_risk_model(train)
    scored = model.score(test, keep=("label",))
    assert scored.count() == test.count()
    bounds = scored.agg({"late_probability": "min"}).first()[0], scored.agg({"late_probability": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    model_auc = RK.auc(scored, "late_probability")
    baseline_auc = RK.auc(RK.baseline_rates(train, test))
    assert model_auc >= baseline_auc - 0.01
