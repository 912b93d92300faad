"""Trips, vehicle states, idle vehicles and docks on small made-up readings, and against direct search."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetscope import queries as q
from fleetscope.operators import docks, registry, states, stations, trips
from fleetscope.sources.tables import READINGS_SCHEMA, read_input
from tests.conftest import tables_dir, telemetry_frame

START = dt.datetime(2026, 2, 2)


def readings_frame(spark, rows):
    """Readings from ``(run, bike, minutes, range, [lon, lat], station, reserved)`` rows; a run is fetched on the hour."""
    at = lambda m: None if m is None else (START + dt.timedelta(minutes=m)).isoformat() + "Z"
    return spark.createDataFrame(
        [(run, START + dt.timedelta(hours=run), bike, at(m), range_m, point, station, None, reserved, False, None) for run, bike, m, range_m, point, station, reserved in rows],
        READINGS_SCHEMA,
    )


def test_trip_ledger_takes_the_last_reading_on_both_sides(spark):
    here, there = [-6.26, 53.35], [-6.26, 53.36]
    rows = [
        (1, "A", 10, 900.0, here, "S1", False),
        (1, "A", 10, 800.0, here, "S1", False),   # same time, lower range: the later one
        (1, "A", 10, 800.0, here, "S1", False),   # repeated
        (2, "B", 10, 500.0, here, None, False),
        (3, "A", 170, 300.0, there, None, False),
        (3, "B", 170, None, None, None, False),   # listed without a break: no trip
        (4, None, 170, 1.0, here, None, False),
        (5, "A", 290, 40000.0, [0.0], "S2", False),  # no full point; the battery was changed
    ]
    got = {(r.bike_id, r.from_run): r for r in trips.trip_ledger(readings_frame(spark, rows).repartition(4)).collect()}
    assert set(got) == {("A", 1), ("A", 3)}
    first, second = got["A", 1], got["A", 3]
    assert (first.to_run, first.from_station, first.to_station, first.range_used_m) == (3, "S1", None, 500.0)
    assert abs(first.distance_m - 1111.95) < 0.1
    assert (second.distance_m, second.range_used_m, second.to_lon, second.to_lat) == (None, -39700.0, 0.0, None)


def test_published_journeys_hide_rare_ones_and_keep_every_trip(spark):
    ledger = q.trip_ledger(spark, tables_dir("sf0.001"))
    for least in (1, 2, 5, 10**6):
        rows = trips.od_release(ledger, min_bikes=least).collect()
        assert sum(r.trips for r in rows) == ledger.count()
        assert all(r.bikes >= least for r in rows if r.from_q is not None)
        assert sum(r.from_q is None for r in rows) <= 1
    assert trips.od_release(ledger.limit(0)).count() == 0


def test_any_past_state_equals_a_direct_search(spark):
    readings = read_input(spark, tables_dir("odd"), "readings")
    history = states.vehicle_state_history(readings).cache()
    runs = readings.groupBy("run_id").agg(F.min("fetched_at").alias("at"))
    listed = readings.where("bike_id IS NOT NULL").groupBy("bike_id", "run_id").agg(F.max(F.struct("station_id", "is_reserved", "is_disabled")).alias("s")).join(runs, "run_id")
    for at in ("2026-02-01 00:00:00", "2026-02-04 07:11:00", "2026-02-09 12:00:00", "2026-02-20 00:00:00"):
        newest = listed.where(F.col("at") <= F.to_timestamp(F.lit(at))).groupBy("bike_id").agg(F.max_by("s", F.struct("at", "run_id")).alias("s"))
        want = {r.bike_id: tuple(r.s) for r in newest.collect()}
        assert {r.bike_id: (r.station_id, r.is_reserved, r.is_disabled) for r in states.state_at(history, at).collect()} == want
    assert history.agg(F.sum("snapshots")).first()[0] == listed.count()
    history.unpersist()


def test_idle_vehicles_stay_near_their_last_point(spark):
    rows, day = [], 24 * 60
    for bike, moves in {
        "still": [(0, 0), (day, 0.0005), (5 * day, 0)],       # about 55 m away and back
        "moved": [(0, 0), (4 * day, 0.01), (5 * day, 0)],
        "left": [(0, 0), (day, 0.01), (day + 1, 0), (5 * day, 0)],
        "same time": [(0, 0), (day, 0), (day, 0.01), (5 * day, 0.01)],
        "astray": [(0, 0), (day, 20), (5 * day, 0)],           # a bad fix, far outside the area
        "silent": [(0, 0)],
    }.items():
        rows += [(1, bike, m, 1.0, [-6.26, 53.35 + d], None, False) for m, d in moves] * 2
    rows += [(1, None, 0, 1.0, [-6.26, 53.35], None, False), (1, "nowhere", 0, 1.0, None, None, False), (1, "never", None, 1.0, [-6.26, 53.35], None, False)]
    t = registry.to_telemetry(readings_frame(spark, rows))
    got = {r.bike_id: round((r.idle_since - START).total_seconds() / 60) for r in states.idle_vehicles(t, START + dt.timedelta(days=5, hours=12)).collect()}
    assert got == {"still": 0, "left": day + 1, "same time": day, "astray": 0, "silent": 0}


def test_service_levels_match_a_count_at_every_minute(spark):
    rng = random.Random(9)
    rows = []
    for bike in range(12):
        at = rng.randrange(60)
        while at < 60 * 30:
            stay, station = rng.choice([0, 20, 90, 400]), rng.choice("XY")
            for m, where in ((0, station), (stay, station), (stay + 1, None)):
                rows.append((f"b{bike}", str(START + dt.timedelta(minutes=at + m)), 1.0, where))
            at += stay + rng.randrange(2, 200)
    visits = stations.station_visits(telemetry_frame(spark, rows)).cache()
    table = spark.createDataFrame([("X", 3), ("Y", 2), ("Z", 4), ("V", None), ("W", 0)], "station_id string, capacity int")
    low, high = 100, 1500
    at = lambda m: START + dt.timedelta(minutes=m)
    held = {s: [0] * (high - low) for s in "XYZ"}
    for v in visits.collect():
        for m in range(low, high):
            held[v.station_id][m - low] += v.first_ts <= at(m) < v.last_ts
    capacity = {"X": 3, "Y": 2, "Z": 4}
    for step in (600, 3600, 10**6):
        got = docks.station_service_levels(visits, table, at(low), at(high), step_s=step).collect()
        assert {r.station_id: (round(60 * r.empty_hours), round(60 * r.full_hours), r.peak_bikes) for r in got} == {
            s: (h.count(0), sum(x >= capacity[s] for x in h), max(h)) for s, h in held.items()
        }
    visits.unpersist()


def test_rebalancing_looks_past_midnight(spark):
    # Two vehicles leave X at 01:00 every night; at 22:00 both stand there.
    rows = []
    for day in range(4):
        for b in "AB":
            rows += [(24 * day + 20, b, 1440 * day + 1200, 1.0, None, "X", False), (24 * day + 25, b, 1440 * day + 1500, 1.0, None, "X", False), (24 * day + 26, b, 1440 * day + 1530, 1.0, None, "Y", False)]
    rows += [(24 * 4 + 20, b, 1440 * 4 + 1200, 1.0, None, "X", False) for b in "AB"]
    readings = readings_frame(spark, rows)
    table = spark.createDataFrame([("X", "x", 5), ("Y", "y", 2)], "station_id string, name string, capacity int")
    t = registry.to_telemetry(readings)
    got = {r.station_id: tuple(r)[3:] for r in docks.station_rebalancing_needs(readings, t, table, START + dt.timedelta(days=4, hours=22)).collect()}
    # Five days of fetches and four nights: 2 - 8/5 vehicles are left at X; Y is empty at once.
    assert got == {"Y": (1, "empty", 1)}
    assert docks.station_rebalancing_needs(readings.limit(0), t.limit(0), table, START).count() == 2


def test_conforming_again_changes_nothing(spark):
    folder = tables_dir("odd")
    readings, vehicles, docks_ = (read_input(spark, folder, n) for n in ("readings", "vehicles", "stations"))
    once = registry.conformed_telemetry(readings, vehicles, docks_)
    again = registry.conformed_telemetry(
        once.select("run_id", "fetched_at", "bike_id", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("last_updated_dt"), F.col("range_m").alias("current_range_meters"), F.array("lon", "lat").alias("coordinates"), "station_id"),
        vehicles, docks_,
    )
    assert once.count() == readings.count()
    assert once.exceptAll(again).count() == 0


def test_ids_match_exactly_before_they_match_loosely(spark):
    vehicles = spark.createDataFrame([("Ab",), ("aB",), ("Cd",), (" x",)], "bike_id string")
    table = spark.createDataFrame([("S1",)], "station_id string")
    rows = [(1, b, None, 1.0, None, s, False) for b, s in (("Ab", "s1 "), ("ab", "S1"), (" CD ", "  "), ("X", ""), ("é", "S2"), (None, None), (None, "s1"))]
    got = registry.conformed_telemetry(readings_frame(spark, rows), vehicles, table).collect()
    assert sorted(((r.bike_id, r.bike_known, r.station_id, r.station_known) for r in got), key=repr) == sorted([
        ("Ab", True, "S1", True), ("ab", False, "S1", True), ("Cd", True, None, None), (" x", True, None, None),
        ("é", False, "S2", False), (None, None, None, None), (None, None, "S1", True),
    ], key=repr)
