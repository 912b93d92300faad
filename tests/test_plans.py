"""Physical plans: built-in expressions only, pushed-down scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from fleetscope import queries as q
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(q.station_crowding(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<station_id:string>" in plan


def test_time_bounded_history_scan_is_pruned(spark):
    plan = _plan(q.to_telemetry(spark, tables_dir("sf0.001")).where("station_id = 'stn-0001'"))
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,stn-0001)]" in plan


def test_recommended_conf_sizes_partitions():
    from fleetscope.session import recommended_conf

    small = recommended_conf(8, 10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = recommended_conf(4000, 100 * 1024**4)
    assert 20_000 < int(big["spark.sql.shuffle.partitions"]) <= 30_000
    assert int(big["spark.sql.files.maxPartitionBytes"]) <= 1024**3 + 1
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_work_folders_live_below_the_shared_folder(spark):
    from fleetscope.session import new_work_dir, shared_dir

    root = shared_dir(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_series_boundaries_reuse_the_single_readings_shuffle(spark):
    # With broadcasts and adaptive execution off, as for inputs too large to broadcast, the
    # readings are scanned and shuffled once; the chunk-boundary branch reuses that shuffle.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(q.previous_reading(spark, tables_dir("sf0.001")))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
