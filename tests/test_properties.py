"""Property tests on small generated telemetry: brute force agrees, sums hold, bounds hold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetscope.operators import series, stations

BASE = dt.datetime(2026, 2, 10, 0, 0, 0)

row = st.tuples(
    st.sampled_from(["A", "a", "B", None]),
    st.one_of(st.none(), st.integers(0, 30).map(lambda m: BASE + dt.timedelta(minutes=37 * m))),
    st.one_of(st.none(), st.sampled_from([0.0, 100.0, 2250.0, 44000.5])),
    st.sampled_from([-6.26, -6.25]),
    st.sampled_from([53.35]),
    st.sampled_from(["stn-0001", "", None]),
)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "bike_id string, ts timestamp, range_m double, lon double, lat double, station_id string")


def _bike_order_key(r):
    bike, ts, rng, lon, lat, stn = r
    return (
        ts is not None, ts or BASE,
        rng is None, -(rng or 0.0),
        lon is not None, lon or 0.0,
        lat is not None, lat or 0.0,
        stn is not None, stn or "",
    )


def _brute_previous(rows):
    out = []
    for bike in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == bike), key=_bike_order_key)
        prev = None
        for r in ordered:
            out.append((*r, prev[2] if prev else None, prev[1] if prev else None))
            prev = r
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_previous_reading_matches_brute_force(spark, rows):
    t = _frame(spark, rows).repartition(3)
    got = sorted((tuple(r) for r in series.previous_reading(t, chunk_seconds=3600).collect()), key=repr)
    assert got == _brute_previous(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_station_counts_sum_and_churn_is_a_share(spark, rows):
    t = _frame(spark, rows)
    crowding = stations.station_crowding(t).collect()
    assert sum(r.bikes for r in crowding) == len(rows)
    occupancy = stations.station_occupancy_latest(t).collect()
    assert sum(r.bikes for r in occupancy) == len({r[0] for r in rows})
    churn = stations.station_churn(t, "2026-02-10 12:00:00").collect()
    assert all(r.churn_rate is None or 0.0 <= r.churn_rate <= 1.0 for r in churn)
