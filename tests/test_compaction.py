"""Compaction of the history: same rows in fewer files, repeated, after appends and after stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import compaction, history
from fleetscope.session import new_work_dir


def append_run(spark, target, run, days=(1, 2), vehicles=40):
    """One run's rows, every vehicle twice, some values missing."""
    rows = [(run, f"2026-02-0{d} 10:{run:02d}:00", None if v % 9 == 0 else f"b{v}", float(v)) for d in days for v in range(vehicles) for _ in "ab"]
    made = spark.createDataFrame(rows, "run_id long, at string, bike_id string, range_m double")
    fetched = F.to_timestamp("at")
    missing = [F.lit(None).cast(t).alias(n) for n, t in (("lon", "double"), ("lat", "double"), ("station_id", "string"))]
    made = made.select("run_id", fetched.alias("fetched_at"), "bike_id", fetched.alias("ts"), "range_m", *missing, F.to_date(fetched).alias("day"))
    made.coalesce(1).write.partitionBy("day").mode("append").parquet(target)


def content(spark, target):
    return sorted(map(str, history.read_history(spark, target).collect()))


def files(spark, target):
    return {(str(r.day), r.file) for r in compaction.stored_files(spark, target).collect()}


def test_merges_leaves_alone_and_follows_appends(spark):
    target = new_work_dir(spark, "compaction-test")
    for run in range(4):
        append_run(spark, target, run)
    before = content(spark, target)
    got = {str(r.day): tuple(r)[1:] for r in compaction.compact_history(spark, target).collect()}
    assert got == {"2026-02-01": (320, 4, 1), "2026-02-02": (320, 4, 1)}
    assert content(spark, target) == before

    merged = files(spark, target)
    assert [tuple(r)[2:] for r in compaction.compact_history(spark, target).collect()] == [(1, 1)] * 2
    assert files(spark, target) == merged

    append_run(spark, target, 9, days=(2, 3))
    before = content(spark, target)
    got = {str(r.day): tuple(r)[1:] for r in compaction.compact_history(spark, target).collect()}
    assert got == {"2026-02-01": (320, 1, 1), "2026-02-02": (400, 2, 1), "2026-02-03": (80, 1, 1)}
    assert content(spark, target) == before
    assert {f for f in merged if f[0] == "2026-02-01"} <= files(spark, target)


def test_large_days_keep_several_files(spark):
    target = new_work_dir(spark, "compaction-test")
    for run in range(6):
        append_run(spark, target, run, days=(1,), vehicles=3000)
    before = content(spark, target)
    size = 20_000
    # Small test files would all be written by one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (day,) = compaction.compact_history(spark, target, target_bytes=size).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = compaction.stored_files(spark, target).agg(F.sum("bytes")).first()[0]
    assert 1 < day.files_after <= -(-stored // size)
    assert content(spark, target) == before


@pytest.mark.parametrize("moment", ["copying", "before replacing", "between days", "day removed"])
def test_stopped_run_is_repeated_safely(spark, monkeypatch, moment):
    target = new_work_dir(spark, "compaction-test")
    for run in range(3):
        append_run(spark, target, run)
    before = content(spark, target)
    copy_days, replace_days = compaction.copy_days, compaction.replace_days

    def stop_copying(spark, target, days, stopped, copy):
        copy_days(spark, target, days[:1], stopped, copy)
        raise InterruptedError

    def stop_replacing(spark, target, copy, name, target_bytes):
        if moment != "before replacing":
            part = new_work_dir(spark, "compaction-part")
            spark.read.parquet(copy).where("day = '2026-02-01'").write.partitionBy("day").parquet(part)
            replace_days(spark, target, part, name, target_bytes)
        if moment == "day removed":
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/day=2026-02-02")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(compaction, *(("copy_days", stop_copying) if moment == "copying" else ("replace_days", stop_replacing)))
        for _ in range(2):  # the second run is stopped as well
            with pytest.raises(InterruptedError):
                compaction.compact_history(spark, target)
    append_run(spark, target, 7)
    got = compaction.compact_history(spark, target).collect()
    assert [r.files_after for r in got] == [1, 1]

    expected = new_work_dir(spark, "compaction-test")
    append_run(spark, expected, 7)
    assert content(spark, target) == sorted(before + content(spark, expected))
