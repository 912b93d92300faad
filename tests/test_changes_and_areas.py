"""Changed rows of result tables, feed properties, and the queues and areas built on trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope import queries as q
from fleetscope.operators import battery, feeds, serving, trips
from fleetscope.plans import changes, refresh
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_input, read_table
from tests.conftest import tables_dir, telemetry_frame
from tests.test_trips_and_states import readings_frame


def kinds(df):
    return sorted((r.change, r.k, r.copies, r.changed) for r in df.collect())


def test_changes_of_a_table_with_a_key(spark):
    schema = "k string, v double"
    old = spark.createDataFrame([("same", 1.0), ("rounded", 0.1 + 0.2), ("other", 1.0), ("gone", 1.0), (None, None)], schema)
    new = spark.createDataFrame([("same", 1.0), ("rounded", 0.3), ("other", 2.0), ("", 1.0), (None, 5.0)], schema)
    diff = changes.table_changes(old, new, ["k"])
    assert sorted((r.change, r.k or "", r.v) for r in diff.collect()) == [("delete", "gone", 1.0), ("insert", "", 1.0), ("update", "", 5.0), ("update", "other", 2.0)]
    once = changes.apply_changes(old, diff, ["k"])
    twice = changes.apply_changes(once, diff, ["k"])
    for served in (once, twice):
        assert changes.table_changes(served, new, ["k"]).count() == 0
        assert served.count() == new.count()


def test_rows_without_a_key_are_compared_copy_by_copy(spark, monkeypatch):
    monkeypatch.setattr(changes, "COPIES", 2)
    frame = lambda rows: spark.createDataFrame([(k, 1.5) for k in rows], "k string, v double")
    old, new = frame(["a", "a", "a", "b", None, "d"]), frame(["a", "b", "b", "b", None, "c"])
    diff = changes.table_changes(old, new, None)
    assert kinds(diff) == [("delete", "a", 1, 2), ("delete", "d", 0, 1), ("insert", "b", 3, 2), ("insert", "c", 1, 1)]
    twice = changes.apply_changes(changes.apply_changes(old, diff, None), diff, None)
    assert twice.exceptAll(new).count() == new.exceptAll(twice).count() == 0
    empty = new.limit(0)
    assert changes.table_changes(empty, empty, None).count() == 0
    assert changes.table_changes(empty, new, None).count() == new.distinct().count()


def test_changed_rows_bring_the_served_tables_up_to_date(spark):
    out = new_work_dir(spark, "changes-test")
    counts = changes.send_changes(spark, read_input(spark, tables_dir("odd"), "readings"), out, q.LAST_REFRESH, q.AS_OF)
    counts = {r.table_name: r for r in counts.collect()}
    assert set(counts) == set(refresh.RESULT_TABLES)
    for name, r in counts.items():
        old, new, served = (refresh.read_result_table(spark, f"{out}/{version}", name) for version in ("old", "new", "served"))
        assert changes.table_changes(served, new, changes.KEYS[name]).count() == 0
        assert r.inserted + r.updated + r.unchanged == new.count() == served.count()
        assert r.deleted + r.updated + r.unchanged == old.count()
        assert read_table(spark, f"{out}/changes/{name}").count() <= r.inserted + r.updated + r.deleted
    assert counts["station_crowding"].updated > 0 and counts["decay_summary"].unchanged > 0


def test_feed_properties_by_type(spark):
    noon, later = dt.datetime(2026, 2, 2, 12), dt.datetime(2026, 2, 3)
    documents = [
        (noon, '{"features": [{"properties": {"a": 1, "A": "1", "b": null, "c": [1], "d": {"x": 1, "x": 2}, "e": true}},'
               ' {"properties": 5}, 7, {"x": 1}, {"properties": null}, {"properties": {"a": 1.5, "a": "last"}}]}'),
        (later, '{"features": [{"properties": {"a": 2.5e3, "b": {}}}, {"properties": {"a": -1}}]}'),
        (later, '{"features": [{"properties": {"lost": 1}}]'),
        (later, '{"features": []}'), (later, "{}"), (later, ""), (later, None),
    ]
    found = feeds.feed_schema_drift(spark.createDataFrame(documents, "minute timestamp, payload string")).collect()
    assert {(r.property, r.json_type): (r.features, r.first_minute, r.last_minute) for r in found} == {
        ("a", "number"): (3, noon, later), ("a", "string"): (1, noon, noon), ("A", "string"): (1, noon, noon),
        ("b", "null"): (1, noon, noon), ("b", "object"): (1, later, later), ("c", "array"): (1, noon, noon),
        ("d", "object"): (1, noon, noon), ("e", "boolean"): (1, noon, noon),
    }


def test_turnover_counts_stays_and_rides(spark):
    here, there = [-6.26, 53.35], [-6.26, 53.40]
    rows = [(run, "keeps the feed going", 0, 1.0, None, None, False) for run in range(1, 9)]
    rows += [(run, "A", 0, 1.0, here, None, False) for run in (1, 2, 3)]      # two hours, then ridden
    rows += [(run, "A", 0, 1.0, there, None, False) for run in (6, 7, 7)]     # an hour, still there
    rows += [(2, "B", 0, 1.0, here, None, False), (4, "B", 0, 1.0, here, None, False), (4, None, 0, 1.0, here, None, False)]
    got = sorted(((r.stays, r.rides, r.parked_hours, r.rides_per_bike_day) for r in trips.area_turnover(readings_frame(spark, rows)).collect()))
    assert got == [(1, 0, 1.0, 0.0), (1, 0, 7.0, 0.0), (3, 2, 2.0, 24.0)]
    readings = read_input(spark, tables_dir("odd"), "readings")
    assert trips.area_turnover(readings).agg(F.sum("rides")).first()[0] == trips.trip_ledger(readings).count()
    assert trips.area_turnover(readings.limit(0)).count() == 0


def test_vehicles_are_fetched_in_order_of_urgency(spark):
    rows = [
        ("flat", "2026-02-10 00:00:00", 100.0, "S"), ("low", "2026-02-10 00:00:00", 2000.0, None),
        ("soon", "2026-02-15 10:00:00", 6250.0, None), ("soon", "2026-02-15 12:00:00", 4250.0, "T"),
        ("later", "2026-02-15 10:00:00", 40100.0, None), ("later", "2026-02-15 11:00:00", 40000.0, None),
        ("unknown", "2026-02-15 10:00:00", None, None), ("full", "2026-02-15 10:00:00", 45000.0, None), (None, "2026-02-15 10:00:00", 1.0, None),
    ]
    queue = serving.dispatch_queue(telemetry_frame(spark, rows * 2), "2026-02-16 00:00:00").orderBy("rank").collect()
    assert [(r.rank, r.bike_id, r.eta_hours, r.station_id) for r in queue] == [(1, "flat", 0.0, "S"), (2, "low", 0.0, None), (3, "soon", 2.0, "T")]
    assert queue[0].lat == 53.3498
    away = telemetry_frame(spark, rows).withColumn("lat", F.lit(0.0))
    assert {r.lat for r in serving.dispatch_queue(away, "2026-02-16 00:00:00").collect()} == {None}


def test_decay_at_any_zoom_has_the_same_events(spark):
    t = q.to_telemetry(spark, tables_dir("odd"))
    rollup = battery.decay_rollup(t).cache()
    assert {r[1] for r in rollup.groupBy("bucket_minutes").agg(F.sum("events")).collect()} == {battery.discharge_events(t).count()}
    hours = {r.start_at: round(r.avg_decay_pct_h, 9) for r in rollup.where("bucket_minutes = 60").collect()}
    assert hours == {r.hour: round(r.avg_decay_pct_h, 9) for r in battery.hourly_decay(t).collect()}
    rollup.unpersist()


def test_crowding_tables_without_a_share_are_ranked_by_vehicles(spark):
    table = spark.createDataFrame([("a", 3, None), ("b", 5, 10.0), ("c", 3, 50.0), ("d", 9, None)], "station_id string, bikes long, pct_full double")
    order = lambda df: [(r.rank, r.station_id, r.pct_full) for r in serving.top_stored_crowding(df, 3).orderBy("rank").collect()]
    assert order(table) == [(1, "c", 50.0), (2, "b", 10.0), (3, "a", None)]
    assert order(table.drop("pct_full")) == [(1, "d", None), (2, "b", None), (3, "a", None)]
