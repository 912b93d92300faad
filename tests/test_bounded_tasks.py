"""Tasks that stay small however many readings there are, and work that is done only once."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from fleetscope.operators import runs, trips
from fleetscope.plans import refresh
from fleetscope.sources.tables import READINGS_SCHEMA
from tests.conftest import telemetry_frame


@pytest.fixture(scope="module")
def readings(spark):
    """Twenty vehicles in 100 snapshots, each away in some of them; some rows are repeated."""
    listed = spark.range(2000).select((F.col("id") % 100).alias("run_id"), F.concat(F.lit("b"), F.floor(F.col("id") / 100)).alias("bike_id"))
    listed = listed.where("run_id % 7 <> length(bike_id)")
    rows = listed.unionByName(listed.where("run_id % 10 = 0")).withColumns({
        "fetched_at": F.timestamp_seconds(F.lit(1_770_000_000) + F.col("run_id") * 600),
        "coordinates": F.array(F.lit(-6.2) + F.col("run_id") / 1000, F.lit(53.3)),
        "current_range_meters": F.lit(20_000.0) - F.col("run_id"),
        "is_reserved": F.lit(False), "is_disabled": F.col("run_id") % 2 == 0,
    }).withColumn("last_updated_dt", F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA]).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("report", [runs.repeated_runs_report, runs.fleet_availability_series])
def test_more_readings_mean_more_tasks(spark, readings, monkeypatch, report):
    want = _rows(report(readings))
    dealt, original = [], runs._dealt
    monkeypatch.setattr(runs, "TASK_ROWS", 100)
    monkeypatch.setattr(runs, "_dealt", lambda *a: dealt.append(original(*a)) or dealt[-1])
    assert _rows(report(readings)) == want and want
    assert dealt[0].rdd.getNumPartitions() == -(-readings.count() // 100)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_move_once_for_the_trip_ledger(spark, readings):
    assert _plan(trips.trip_ledger(readings)).count("Exchange hashpartitioning") == 1


def test_published_trips_are_found_once(spark, readings):
    assert "Window" not in _plan(trips.od_release(trips.trip_ledger(readings)))


def test_result_tables_of_a_refresh_are_written_at_the_same_time(spark, monkeypatch):
    meet = threading.Barrier(len(refresh.RESULT_TABLES), timeout=60)
    monkeypatch.setattr(refresh, "replace_table", lambda df, target: meet.wait())
    t = telemetry_frame(spark, [("a", "2026-02-15 10:00:00", 900.0, "s")])
    refresh.replace_result_tables(spark, t, "tables", "2026-02-16 00:00:00")
