"""Approximate aggregates against exact ones, and the graph analyses against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from fleetscope import queries as q
from fleetscope.operators import graph, runs, stations
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def t(spark):
    return q.to_telemetry(spark, tables_dir("odd"))


def test_station_activity_approx_within_bounds(t):
    exact = {r.station_id: (r.distinct_bikes_24h, r.events_24h) for r in stations.station_activity(t, q.AS_OF).collect()}
    approx = {r.station_id: (r.distinct_bikes_24h, r.events_24h) for r in stations.station_activity_approx(t, q.AS_OF).collect()}
    assert approx.keys() == exact.keys()
    for key, (bikes, events) in exact.items():
        est, ev = approx[key]
        assert ev == events
        if bikes <= 10:
            assert est == bikes
        else:
            assert abs(est - bikes) <= 0.1 * bikes


def _rank_ok(values, value, p, n):
    ordered = sorted(values)
    lo, hi = ordered.index(value) + 1, len(ordered) - ordered[::-1].index(value)
    target = math.ceil(p * n)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_hourly_range_quantiles(t):
    rows = t.where("ts IS NOT NULL AND range_m IS NOT NULL").select("ts", "range_m").collect()
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[r.ts.replace(minute=0, second=0, microsecond=0)].append(r.range_m)
    got = runs.hourly_range_quantiles_approx(t).collect()
    assert len(got) == len(by_hour)
    for r in got:
        values = by_hour[r.hour]
        assert r.readings == len(values)
        for p, v in ((0.1, r.p10_m), (0.5, r.p50_m), (0.9, r.p90_m)):
            assert v in values and _rank_ok(values, v, p, len(values))


def test_staleness_quantiles(spark):
    readings = q._readings(spark, tables_dir("odd"))
    from fleetscope.operators.telemetry import to_telemetry

    rows = to_telemetry(readings, keep=("run_id", "fetched_at")).where("ts IS NOT NULL").collect()
    ages = defaultdict(list)
    for r in rows:
        ages[r.run_id].append((r.fetched_at - r.ts).total_seconds())
    got = runs.staleness_quantiles_approx(readings).collect()
    assert len(got) == len(ages)
    for r in got:
        values = ages[r.run_id]
        assert r.readings == len(values)
        for p, v in ((0.5, r.p50_age_s), (0.95, r.p95_age_s)):
            assert any(abs(v - x) < 1e-6 for x in values)
            nearest = min(values, key=lambda x: abs(x - v))
            assert _rank_ok(values, nearest, p, len(values))


@pytest.fixture(scope="module")
def flows(t):
    return stations.station_flows(t).collect()


def test_pagerank_matches_power_iteration(spark, flows):
    nodes = sorted({r.from_station for r in flows} | {r.to_station for r in flows})
    ix = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for r in flows:
        m[ix[r.to_station], ix[r.from_station]] += r.moves
        out[ix[r.from_station]] += r.moves
    share = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        dangling = x[out == 0].sum()
        x = 0.15 / n + 0.85 * (share @ x + dangling / n)
    frame = spark.createDataFrame([tuple(r) for r in flows], "from_station string, to_station string, moves long, bikes long")
    got = {r.station_id: r.score for r in graph.station_flow_rank(frame).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for s in nodes:
        assert abs(got[s] - x[ix[s]]) < 1e-9


def test_components_match_union_find(spark, flows):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in flows:
        a, b = find(r.from_station), find(r.to_station)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in list(parent):
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    frame = spark.createDataFrame([tuple(r) for r in flows], "from_station string, to_station string, moves long, bikes long")
    got = {r.station_id: (r.component, r.size) for r in graph.station_flow_components(frame).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    # A path a-b-c-d plus a separate pair x-y: labels must travel the whole path.
    rows = [("d", "c", 1, 1), ("c", "b", 1, 1), ("b", "a", 1, 1), ("y", "x", 2, 1)]
    frame = spark.createDataFrame(rows, "from_station string, to_station string, moves long, bikes long")
    got = {r.station_id: (r.component, r.size) for r in graph.station_flow_components(frame).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}
