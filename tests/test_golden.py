"""Hand-checkable cases for every threshold and NULL rule of the battery and station analyses.

Fifteen readings at one point, as of 2024-01-02 12:00:00, with default parameters.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import battery, series, stations
from tests.conftest import telemetry_frame

AS_OF = "2024-01-02 12:00:00"

ROWS = [
    ("A", "2024-01-02 10:00:00", 45000.0, "S1"),
    ("A", "2024-01-02 10:30:00", 40500.0, "S1"),    # 10% drop in half an hour
    ("A", "2024-01-02 11:00:00", 39600.0, "S2"),    # 2% drop, exactly on the hour
    ("A", "2024-01-02 11:30:00", 45000.0, "S2"),    # a recharge is no discharge
    ("B", "2024-01-01 12:00:00", 2250.0, "S1"),     # exactly 24 h old; exactly at the limit
    ("B", "2024-01-02 06:00:00", 1800.0, "S1"),     # exactly 6 h old; 1% drop in 18 h
    ("C", "2024-01-01 11:59:59", 0.0, "S3"),        # a ghost; one second outside the window
    ("D", "2024-01-02 09:00:00", 9000.0, None),
    ("D", "2024-01-02 10:10:00", None, None),       # NULL range
    ("D", "2024-01-02 10:20:00", 4500.0, None),     # previous range NULL: no discharge
    ("E", None, 1000.0, "S2"),                      # NULL time: alert, not ghost, not recent
    ("F", "2024-01-02 10:00:00.1", 9000.0, "S2"),
    ("F", "2024-01-02 10:00:00.9", 8000.0, "S2"),   # same whole second: no discharge
    ("G", "2024-01-02 10:00:00", 18000.0, "S1"),
    ("G", "2024-01-02 10:45:00", 9000.0, "S1"),     # 20% drop in 0.75 h
]


@pytest.fixture(scope="module")
def t(spark):
    return telemetry_frame(spark, ROWS)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_discharge_events(t):
    got = {(r.bike_id, r.ts): round(r.decay_pct_h, 9) for r in battery.discharge_events(t).collect()}
    assert got == {
        ("A", _ts("2024-01-02 10:30:00")): 10.0,
        ("A", _ts("2024-01-02 11:00:00")): 2.0,
        ("B", _ts("2024-01-02 06:00:00")): 1.0,
        ("G", _ts("2024-01-02 10:45:00")): 20.0,
    }


@pytest.mark.parametrize("per_hour, expected", [
    (False, {6: 1.0, 10: 15.0, 11: 2.0}),
    (True, {6: 0.055556, 10: 23.333333, 11: 4.0}),
])
def test_hourly_decay(t, per_hour, expected):
    got = {r.hour.hour: round(r.avg_decay_pct_h, 6) for r in battery.hourly_decay(t, per_hour=per_hour).collect()}
    assert got == expected


def test_low_range_alerts(t):
    got = sorted((r.bike_id, r.range_m) for r in battery.low_range_alerts(t).collect())
    assert got == [("B", 1800.0), ("C", 0.0), ("E", 1000.0)]


def test_latest_per_bike(t):
    got = {r.bike_id: r.ts for r in series.latest_per_bike(t).collect()}
    assert got == {
        "A": _ts("2024-01-02 11:30:00"), "B": _ts("2024-01-02 06:00:00"), "C": _ts("2024-01-01 11:59:59"),
        "D": _ts("2024-01-02 10:20:00"), "E": None, "F": _ts("2024-01-02 10:00:00.900000"),
        "G": _ts("2024-01-02 10:45:00"),
    }


def test_ghost_bikes(t):
    assert [r.bike_id for r in battery.ghost_bikes(t, AS_OF).collect()] == ["C"]


def test_station_crowding(t):
    got = {r.station_id: r.bikes for r in stations.station_crowding(t).collect()}
    assert got == {"S1": 6, "S2": 5, "S3": 1, None: 3}
    latest = {r.station_id: r.bikes for r in stations.station_occupancy_latest(t).collect()}
    assert latest == {"S1": 2, "S2": 3, "S3": 1, None: 1}


def test_station_churn(t):
    got = sorted(
        (tuple(r) for r in stations.station_churn(t, AS_OF).collect()), key=lambda r: (r[0] is None, r[0] or "")
    )
    assert got == [("S1", 3, 6, 6, 0.5), ("S2", 2, 4, 5, 0.4), (None, 1, 3, None, None)]


def test_churn_pct_follows_schema(spark):
    full = spark.createDataFrame([("S1", 3, 6, 6, 0.5)], "station_id string, distinct_bikes_24h long, events_24h long, current_bikes long, churn_rate double")
    assert stations.with_churn_pct(full).first().churn_pct == 50.0
    no_rate = full.drop("churn_rate").union(spark.createDataFrame([("S2", 3, 6, 0)], "station_id string, distinct_bikes_24h long, events_24h long, current_bikes long"))
    got = {r.station_id: r.churn_pct for r in stations.with_churn_pct(no_rate).collect()}
    assert got == {"S1": 50.0, "S2": None}
    bare = full.select("station_id")
    assert stations.with_churn_pct(bare).first().churn_pct is None


def test_full_range_per_vehicle(spark):
    from fleetscope.operators import registry

    # Made-up registry and readings: registry range, registry type, reported type, unknown.
    vehicles = spark.createDataFrame(
        [("v1", "scooter-std", 40000.0), ("v2", "scooter-lr", None), ("v3", None, None)],
        "bike_id string, vehicle_type_id string, max_range_meters double",
    )
    readings = spark.createDataFrame(
        [
            (1, "v1", 41000.0, "scooter-lr"),   # registry range 40 km wins over any type
            (1, "v2", 59000.0, "scooter-std"),  # registry type (60 km) wins over the reported type
            (1, "v3", 46000.0, "scooter-std"),  # no registry values: reported type (45 km)
            (1, "v4", 90000.0, None),           # unknown vehicle and type: not judged
            (1, "v1", 1900.0, None),            # below 5% of 40 km
            (1, "v2", 2900.0, None),            # below 5% of 60 km, above 5% of 45 km
            (1, "v4", 2300.0, None),            # unknown: 5% of the 45 km default
        ],
        "run_id long, bike_id string, current_range_meters double, vehicle_type_id string",
    ).selectExpr(
        "run_id", "timestamp'2026-02-02 10:00:00' AS fetched_at", "bike_id", "'2026-02-02T10:00:00Z' AS last_updated_dt",
        "current_range_meters", "array(-6.26D, 53.35D) AS coordinates", "CAST(NULL AS STRING) AS station_id", "vehicle_type_id",
    )
    over = {(r.bike_id, r.range_m): r.excess_m for r in registry.range_above_full_battery(readings, vehicles).collect()}
    assert over == {("v1", 41000.0): 1000.0, ("v3", 46000.0): 1000.0}
    alerts = {(r.bike_id, r.limit_m) for r in registry.low_range_alerts_by_type(readings, vehicles).collect()}
    assert alerts == {("v1", 2000.0), ("v2", 3000.0)}


def test_decay_by_other_buckets(t):
    got = {r.hour: round(r.avg_decay_pct_h, 6) for r in battery.hourly_decay(t, bucket="1 day").collect()}
    assert got == {_ts("2024-01-02 00:00:00"): 8.25}


def test_stations_ranked_by_a_share_they_already_have(spark):
    from fleetscope.operators import serving

    table = spark.createDataFrame([("S1", 9, 10.0), ("S2", 1, 90.0), ("S3", 5, None)], "station_id string, bikes long, pct_full double")
    assert [r.station_id for r in serving.top_full_stations(table, k=3).collect()] == ["S2", "S1", "S3"]
    assert [r.station_id for r in serving.top_full_stations(table.drop("pct_full"), k=3).collect()] == ["S1", "S3", "S2"]
