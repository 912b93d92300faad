"""The chunked series operators against plain windows, history storage and retention."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope import queries as q
from fleetscope.operators import series
from fleetscope.plans import history
from tests.conftest import tables_dir, telemetry_frame


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_chunked_lag_equals_plain_window_with_a_hot_key(spark):
    t = q.to_telemetry(spark, tables_dir("odd"))
    # Make every third reading one hot key (no id), as a stuck feed might.
    hot = t.withColumn("bike_id", F.when(F.hash(*t.columns) % 3 == 0, F.lit(None)).otherwise(F.col("bike_id")))
    w = Window.partitionBy("bike_id").orderBy(*series.bike_order())
    plain = hot.select("*", F.lag("range_m").over(w).alias("prev_range"), F.lag("ts").over(w).alias("prev_ts"))
    for chunk in (600, 3600, 86400):
        assert _rows(series.previous_reading(hot, chunk_seconds=chunk)) == _rows(plain)


def test_readings_without_id_and_time_are_spread_by_range(spark):
    rows = spark.range(20_000).select(
        F.lit(None).cast("string").alias("bike_id"), F.lit(None).cast("timestamp").alias("ts"),
        F.when(F.col("id") % 1000 > 0, (F.col("id") * 7919 % 45_000).cast("double")).alias("range_m"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), F.lit(None).cast("string").alias("station_id"),
    )
    largest = series.ordered_series(rows).agg(F.max(series.POS)).first()[0]
    assert largest < 100
    ranges = [r.range_m for r in rows.collect() if r.range_m is not None]
    got = series.previous_reading(rows).where("range_m IS NOT NULL").agg(F.count_if(F.col("prev_range") < F.col("range_m")), F.count("prev_range")).first()
    assert tuple(got) == (0, len(ranges) - 1)


def test_latest_per_bike_is_order_free_and_exact_about_ties(spark):
    rows = [
        ("A", "2026-02-02 10:00:00", 100.0, "S1"),
        ("A", "2026-02-02 10:00:00", 50.0, "S1"),   # same time: the lower range is later
        ("A", None, 10.0, "S1"),
        ("a", "2026-02-02 09:00:00", 10.0, None),   # case matters
        (None, "2026-02-02 08:00:00", 5.0, None),
        (None, None, 7.0, None),
        ("B", None, 10.0, "S1"),                    # only NULL times
        ("B", None, None, "S2"),                    # NULL range sorts last
    ]
    t = telemetry_frame(spark, rows)
    got = {(r.bike_id): (r.range_m, r.station_id) for r in series.latest_per_bike(t.repartition(3)).collect()}
    assert got == {"A": (50.0, "S1"), "a": (10.0, None), None: (5.0, None), "B": (None, "S2")}


def test_sessions_split_on_long_silences(spark):
    rows = [
        ("A", "2026-02-02 10:00:00", 1.0, None),
        ("A", "2026-02-02 11:00:00", 1.0, None),   # exactly one hour: same session
        ("A", "2026-02-02 12:00:01", 1.0, None),   # more than an hour: new session
        ("A", "2026-02-02 12:00:01", 1.0, None),
        ("B", "2026-02-02 10:00:00", 1.0, None),
    ]
    got = _rows(series.bike_report_sessions(telemetry_frame(spark, rows)))
    import datetime as dt

    assert got == sorted([
        ("A", dt.datetime(2026, 2, 2, 10), dt.datetime(2026, 2, 2, 11), 2),
        ("A", dt.datetime(2026, 2, 2, 12, 0, 1), dt.datetime(2026, 2, 2, 12, 0, 1), 2),
        ("B", dt.datetime(2026, 2, 2, 10), dt.datetime(2026, 2, 2, 10), 1),
    ], key=repr)


def test_history_by_day_and_retention(spark):
    readings = q._readings(spark, tables_dir("odd"))
    out = tempfile.mkdtemp(prefix="hist-") + "/h"
    history.write_history_by_day(readings, out)
    days = sorted(d for d in os.listdir(out) if d.startswith("day="))
    assert len(days) >= 10
    one = history.read_history(spark, out, "2026-02-05", "2026-02-05")
    want = readings.where(F.to_date("fetched_at") == F.lit("2026-02-05").cast("date")).count()
    assert one.count() == want
    # The day bounds reach the scan as partition filters, so only that folder is read.
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-02-05" in plan
    # Rewriting the same days is idempotent.
    history.write_history_by_day(readings, out)
    assert history.read_history(spark, out).count() == readings.count()
    kept = history.apply_retention(spark, out, q.AS_OF, retention_s=7 * 86400)
    cutoff = F.to_timestamp(F.lit(q.AS_OF)) - F.expr("INTERVAL 7 DAYS")
    assert kept.count() == readings.where(F.col("fetched_at") >= cutoff).count()
    assert kept.where(F.col("fetched_at") < cutoff).count() == 0
