"""The telemetry history: append, day-partitioned storage, bounded reads and retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.time import seconds_interval, timestamp_literal
from fleetscope.operators.telemetry import TELEMETRY_SQL, TO_TELEMETRY_SQL, to_telemetry
from fleetscope.session import shared_dir
from fleetscope.sources.tables import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, append_table

HISTORY_COLUMNS = ["day", "run_id", "fetched_at", *TELEMETRY_COLUMNS]
# Stored columns of the day-partitioned history; ``day`` comes from the folder names.
HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *TELEMETRY_SCHEMA.fields,
    T.StructField("day", T.DateType()),
])


def append_history(t: DataFrame, target: str, format: str = "parquet") -> None:
    """Append telemetry rows to the history table, every repeated reading included."""
    append_table(t.select(*TELEMETRY_COLUMNS), target, format)


def write_history_by_day(readings: DataFrame, target: str) -> None:
    """Store mapped readings under one folder per UTC fetch day (``day=YYYY-MM-DD``).

    Days present in the input are replaced as a whole and other days are left alone, so
    rewriting a day is idempotent. Rows are clustered by day before the write; adaptive
    execution splits a large day over several tasks.
    """
    t = to_telemetry(readings, keep=("run_id", "fetched_at")).withColumn("day", F.to_date("fetched_at"))
    (
        t.hint("rebalance", "day")
        .write.partitionBy("day")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(target)
    )


def read_history(spark: SparkSession, target: str, first_day=None, last_day=None) -> DataFrame:
    """The stored history, optionally only the days in ``[first_day, last_day]``.

    The day bounds are filters on the partition column, so only those folders are listed
    and read.
    """
    h = spark.read.schema(HISTORY_SCHEMA).parquet(target)
    if first_day is not None:
        h = h.where(F.col("day") >= F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        h = h.where(F.col("day") <= F.lit(str(last_day)).cast("date"))
    return h.select(*HISTORY_COLUMNS)


def apply_retention(spark: SparkSession, target: str, as_of, retention_s: int = 7 * 86400) -> DataFrame:
    """Delete history rows fetched before ``as_of - retention``; return the history after.

    Only the boundary day holds both kinds of rows. Its rows to keep are written beside it
    first and then take its place; days before it are left holding an empty file with the
    schema, and days after it are not touched.
    """
    cutoff = timestamp_literal(as_of) - seconds_interval(retention_s)
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    boundary_day = (as_of_dt - _dt.timedelta(seconds=retention_s)).date()
    history = spark.read.parquet(target)
    old = history.where(F.col("day") <= F.lit(str(boundary_day)).cast("date"))
    # The list of day folders to rewrite: one small row per stored day.
    days = sorted(r[0] for r in old.select("day").distinct().collect())
    if not days:
        return read_history(spark, target)
    shared_dir(spark)
    kept = old.where((F.col("day") == F.lit(boundary_day)) & (F.col("fetched_at") >= cutoff)).checkpoint(eager=True)
    if kept.take(1):
        kept.hint("rebalance", "day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(target)
        days = [d for d in days if d != boundary_day]
    for day in days:
        kept.limit(0).drop("day").write.mode("overwrite").parquet(f"{target.rstrip('/')}/day={day}")
    return read_history(spark, target)


# ---- Reference SQL (DuckDB) over the readings table ----

APPEND_HISTORY_SQL = f"SELECT * FROM ({TO_TELEMETRY_SQL}) a UNION ALL SELECT * FROM ({TO_TELEMETRY_SQL}) b"

PARTITION_HISTORY_BY_DAY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, run_id, fetched_at, bike_id, ts, range_m, lon, lat, station_id
FROM ({TELEMETRY_SQL}) t
"""

HISTORY_RETENTION_SQL = f"""
SELECT * FROM ({PARTITION_HISTORY_BY_DAY_SQL}) h
WHERE fetched_at >= TIMESTAMP '2026-02-16 00:00:00' - INTERVAL 7 DAY
"""
