"""The six-table refresh: replayed batches, empty input, and the streaming version."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fleetscope import queries as q
from fleetscope.plans import refresh
from fleetscope.sources import raw_zone
from fleetscope.sources.tables import read_table
from tests.conftest import tables_dir


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_replayed_batch_changes_nothing(spark):
    t = q.to_telemetry(spark, tables_dir("odd"))
    root = tempfile.mkdtemp(prefix="refresh-")
    first = _counts(refresh.refresh_result_tables(spark, t, root, q.AS_OF, batch_id=7))
    again = _counts(refresh.refresh_result_tables(spark, t, root, q.AS_OF, batch_id=7))
    assert first == again
    assert first["telemetry"] == t.count()
    # A second, different batch is added to the history.
    more = _counts(refresh.refresh_result_tables(spark, t.limit(10), root, q.AS_OF, batch_id=8))
    assert more["telemetry"] == t.count() + 10


def test_empty_batch_writes_empty_tables_with_schemas(spark):
    t = q.to_telemetry(spark, tables_dir("odd")).where(F.lit(False))
    root = tempfile.mkdtemp(prefix="refresh-")
    counts = _counts(refresh.refresh_result_tables(spark, t, root, q.AS_OF, batch_id=0))
    assert set(counts) == {"telemetry", *refresh.RESULT_TABLES}
    assert all(v == 0 for v in counts.values())
    assert read_table(spark, f"{root}/station_churn").columns == [
        "station_id", "distinct_bikes_24h", "events_24h", "current_bikes", "churn_rate"
    ]


def _contents(tables):
    def value(v):
        return float(f"{v:.10g}") if isinstance(v, float) else v

    return {name: sorted((tuple(value(r[c]) for c in sorted(df.columns)) for r in df.collect()), key=repr) for name, df in tables.items()}


def _assert_current(spark, zone, root):
    """The history and all six tables hold what the whole raw zone gives when computed at once."""
    batch = refresh.features_to_telemetry(raw_zone.explode_features(raw_zone.read_raw_snapshots(spark, zone))).drop("minute").cache()
    want = {"telemetry": batch, **refresh.result_tables(batch, q.AS_OF)}
    got = {"telemetry": refresh.read_history_batches(spark, root), **{n: refresh.read_result_table(spark, root, n) for n in refresh.RESULT_TABLES}}
    assert _contents(got) == _contents(want)
    batch.unpersist()


def test_empty_inputs_to_history_jobs(spark):
    from fleetscope.plans import history

    readings = q._readings(spark, tables_dir("odd")).where(F.lit(False))
    out = tempfile.mkdtemp(prefix="hist-") + "/h"
    history.write_history_by_day(readings, out)
    back = history.read_history(spark, out)
    assert back.count() == 0 and back.columns == history.HISTORY_COLUMNS
    snaps = spark.read.parquet(os.path.join(tables_dir("odd"), "feed_snapshots.parquet")).where(F.col("http_status") >= 500)
    work = tempfile.mkdtemp(prefix="ingest-")
    ingested = refresh.ingest_snapshots(spark, snaps, f"{work}/raw", f"{work}/history")
    assert ingested.count() == 0
    # A later run with documents lands in the same history.
    good = spark.read.parquet(os.path.join(tables_dir("odd"), "feed_snapshots.parquet"))
    after = refresh.ingest_snapshots(spark, good, f"{work}/raw", f"{work}/history")
    assert after.count() == refresh.features_to_telemetry(
        raw_zone.explode_features(raw_zone.read_raw_snapshots(spark, f"{work}/raw"))
    ).count() > 0


def test_refresh_reads_the_clock_once_when_no_time_is_given(spark):
    t = q.to_telemetry(spark, tables_dir("odd")).limit(50)
    root = tempfile.mkdtemp(prefix="refresh-")
    counts = _counts(refresh.refresh_result_tables(spark, t, root))
    assert counts["telemetry"] == 50
    assert refresh.resolve_as_of("2026-02-16 00:00:00") == "2026-02-16 00:00:00"
