"""Refreshing the six result tables, and ingesting fetched snapshots into the history.

A refresh appends a telemetry batch to the history and replaces six tables, each computed
over the history with one ``as_of`` resolved once for all six:

``decay_summary``   hourly fleet-wide mean discharge
``hex_demand``      readings per flat-grid hexagon cell
``idle_alerts``     low-range readings
``station_crowding`` readings per station
``ghost_bikes``     vehicles silent for six hours
``station_churn``   24-hour distinct vehicles against all readings per station

The history is stored per batch (``batch=<id>``) with dynamic partition overwrite, so a
replayed batch replaces its own rows instead of adding them again. The history is read once
and persisted while the six tables are computed from it.
"""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.battery import GHOST_BIKES_SQL, HOURLY_DECAY_SQL, LOW_RANGE_ALERTS_SQL, ghost_bikes, hourly_decay, low_range_alerts
from fleetscope.operators.cells import HEX_DEMAND_PLANAR_SQL, hex_demand_h3, hex_demand_planar
from fleetscope.operators.stations import STATION_CHURN_SQL, STATION_CROWDING_SQL, station_churn, station_crowding
from fleetscope.operators.telemetry import TELEMETRY_EXPRESSIONS_SQL, TO_TELEMETRY_SQL, telemetry_columns
from fleetscope.session import run_together
from fleetscope.sources.raw_zone import (
    CORRUPT,
    EXPLODE_FEATURES_SQL,
    LAND_RAW_SNAPSHOTS_SQL,
    explode_features,
    feature_columns,
    land_raw_snapshots,
    read_raw_snapshots,
    winning_fetches,
)
from fleetscope.sources.tables import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, read_or_empty, read_table, replace_table

RESULT_TABLES = ("decay_summary", "hex_demand", "idle_alerts", "station_crowding", "ghost_bikes", "station_churn")
HISTORY_TABLE = "telemetry"


def result_tables(t: DataFrame, as_of, grid: str = "planar") -> dict[str, DataFrame]:
    """The six result tables over telemetry ``t`` as of one time."""
    demand = hex_demand_h3(t) if grid == "h3" else hex_demand_planar(t)
    return {
        "decay_summary": hourly_decay(t),
        "hex_demand": demand,
        "idle_alerts": low_range_alerts(t),
        "station_crowding": station_crowding(t),
        "ghost_bikes": ghost_bikes(t, as_of),
        "station_churn": station_churn(t, as_of),
    }


def write_batch(t: DataFrame, root: str, batch_id: int | str) -> None:
    """Store one telemetry batch in the history under its batch id (replay-safe)."""
    (
        t.select(*TELEMETRY_COLUMNS)
        .withColumn("batch", F.lit(str(batch_id)))
        .write.partitionBy("batch")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(f"{root}/{HISTORY_TABLE}")
    )


def read_history_batches(spark: SparkSession, root: str) -> DataFrame:
    """All telemetry stored by :func:`write_batch`, or an empty table when there is none.

    The schema is declared, so a history holding only empty batches reads as empty.
    """
    stored = read_or_empty(spark, f"{root}/{HISTORY_TABLE}", T.StructType([*TELEMETRY_SCHEMA.fields, PROBLEM]))
    return stored.where("problem IS NULL").select(*TELEMETRY_COLUMNS)


def write_minutes(rows: DataFrame, root: str) -> None:
    """Store the rows of :func:`minute_rows` in the history, each minute as a batch of its own,
    so that a document fetched later replaces what its minute held."""
    (
        rows.select(*TELEMETRY_COLUMNS, "problem", F.date_format("minute", "yyyyMMddHHmm").alias("batch"))
        .repartition("batch")
        .write.partitionBy("batch")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(f"{root}/{HISTORY_TABLE}")
    )


def replace_result_tables(spark: SparkSession, t: DataFrame, root: str, as_of, grid: str = "planar") -> None:
    """Compute the six tables over ``t`` and replace each in full under ``root``."""
    t = t.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_together(spark, [partial(replace_table, df, f"{root}/{name}") for name, df in result_tables(t, as_of, grid).items()])
    finally:
        t.unpersist()


def read_result_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the six result tables. Alerts may be stored in parts, of which there may be none."""
    if name == "idle_alerts":
        return read_or_empty(spark, f"{root}/{name}", TELEMETRY_SCHEMA).select(*TELEMETRY_COLUMNS)
    return read_table(spark, f"{root}/{name}")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_count)`` for the history and the six result tables, read back."""
    tables = [read_history_batches(spark, root), *[read_result_table(spark, root, name) for name in RESULT_TABLES]]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in zip((HISTORY_TABLE, *RESULT_TABLES), tables)
    ]
    return reduce(DataFrame.unionByName, parts)


def resolve_as_of(as_of=None) -> str:
    """The reporting time as UTC text: the given one, or the current time read once."""
    if as_of is not None:
        return as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def refresh_result_tables(
    spark: SparkSession, batch: DataFrame, root: str, as_of=None, batch_id: int | str = 0, scope: str = "history", grid: str = "planar"
) -> DataFrame:
    """Append ``batch`` to the history and rebuild the six tables as of ``as_of``.

    ``as_of`` defaults to the current time, read once so that all six tables share it.
    ``scope="history"`` computes them over all telemetry so far; ``scope="snapshot"`` over the
    batch alone. Returns the row counts of the seven tables as written.
    """
    as_of = resolve_as_of(as_of)
    write_batch(batch, root, batch_id)
    source = read_history_batches(spark, root) if scope == "history" else batch.select(*TELEMETRY_COLUMNS)
    replace_result_tables(spark, source, root, as_of, grid)
    return table_row_counts(spark, root)


def features_to_telemetry(features: DataFrame) -> DataFrame:
    """Map exploded feature rows to telemetry, keeping the stored ``minute`` in front."""
    return features.select("minute", *telemetry_columns())


def _day_paths(raw_root: str, minutes: DataFrame) -> list[str]:
    # One short text per day of the batch: the folders to list, not data.
    days = sorted(r[0] for r in minutes.select(F.date_format("minute", "yyyy-MM-dd")).distinct().collect())
    return [f"{raw_root}/dt={d}" for d in days]


def minute_rows(raw: DataFrame) -> DataFrame:
    """Telemetry of every document, and one row with a ``problem`` for each that has none.

    That row (``corrupt`` or ``no_features``) takes the place of what the minute held before.
    """
    problem = F.when(F.col(CORRUPT).isNotNull(), "corrupt").when(F.coalesce(F.size("features"), F.lit(0)) <= 0, "no_features")
    features = raw.select("minute", problem.alias("problem"), F.explode_outer("features").alias("f"))
    return features.select("minute", "problem", *feature_columns()).select("minute", *telemetry_columns(), "problem")


def store_minutes(rows: DataFrame, history_root: str) -> None:
    """Store the rows of :func:`minute_rows` in the history, minute by minute.

    Every minute has a folder (``dt``/``hhmm``) that is replaced as a whole, so loading a
    document again adds no rows, and a minute replaced by a corrupt document loses its old ones.
    A document's rows come from one task, which writes them as one file without a shuffle.
    """
    (
        rows.withColumns({"dt": F.date_format("minute", "yyyy-MM-dd"), "hhmm": F.date_format("minute", "HHmm")})
        .write.partitionBy("dt", "hhmm")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(history_root)
    )


def _stored_documents(spark: SparkSession, snapshots: DataFrame, raw_root: str) -> DataFrame | None:
    """The documents that the raw zone holds for the minutes of some fetches; None without any."""
    minutes = winning_fetches(snapshots).select("minute")
    paths = _day_paths(raw_root, minutes)
    return read_raw_snapshots(spark, raw_root, paths=paths).join(minutes, "minute", "left_semi") if paths else None


def ingest_snapshots(spark: SparkSession, snapshots: DataFrame, raw_root: str, history_root: str) -> DataFrame:
    """Land fetched snapshots, parse them and add their telemetry to the history.

    Only the day folders of the batch's minutes are listed and read. A run that broke off can
    be repeated. Returns the history read back; :func:`ingest_problems` lists what gave no rows.
    """
    land_raw_snapshots(snapshots, raw_root)
    raw = _stored_documents(spark, snapshots, raw_root)
    if raw is not None:
        store_minutes(minute_rows(raw), history_root)
    return read_ingested(spark, history_root)


PROBLEM = T.StructField("problem", T.StringType())
INGESTED_SCHEMA = T.StructType([T.StructField("minute", T.TimestampType()), *TELEMETRY_SCHEMA.fields, PROBLEM])


def read_ingested(spark: SparkSession, history_root: str) -> DataFrame:
    """The ingested history: minute and the six telemetry columns (empty if nothing parsed)."""
    return read_or_empty(spark, history_root, INGESTED_SCHEMA).where("problem IS NULL").select("minute", *TELEMETRY_COLUMNS)


def ingest_problems(spark: SparkSession, history_root: str) -> DataFrame:
    """Stored minutes whose document gave no telemetry: ``minute`` and ``problem``."""
    return read_or_empty(spark, history_root, INGESTED_SCHEMA).where("problem IS NOT NULL").select("minute", "problem")


def load_archive(spark: SparkSession, paths: str | list[str], history_root: str) -> DataFrame:
    """Load an archive of ``YYYY/MM/DD/HH/MM.json.gz`` documents, or some of its folders or files,
    into the history.

    A minute loaded before is replaced by its document, so loading again adds no rows and a load
    that broke off can be repeated. Returns the history read back; :func:`ingest_problems` lists the
    documents that gave no rows.
    """
    store_minutes(minute_rows(read_raw_snapshots(spark, paths)), history_root)
    return read_ingested(spark, history_root)


def snapshot_refresh_run(spark: SparkSession, snapshots: DataFrame, root: str, as_of=None, grid: str = "planar") -> DataFrame:
    """The scheduled run on one fetch: land the newest stored fetch and rebuild every result
    table from that snapshot alone."""
    newest = snapshots.where(F.col("http_status").between(200, 299)).orderBy(
        F.col("fetched_at").desc(), F.col("snapshot_id").desc()
    ).limit(1)
    raw_root = f"{root}/raw"
    land_raw_snapshots(newest, raw_root)
    raw = _stored_documents(spark, newest, raw_root)
    if raw is None:
        batch = spark.createDataFrame([], TELEMETRY_SCHEMA)
    else:
        batch = features_to_telemetry(explode_features(raw)).select(*TELEMETRY_COLUMNS)
    return refresh_result_tables(spark, batch, root, as_of, batch_id=0, scope="snapshot", grid=grid)


# ---- Reference SQL (DuckDB), as of 2026-02-16 00:00:00 ----

INGEST_SNAPSHOTS_SQL = f"""
SELECT minute, {TELEMETRY_EXPRESSIONS_SQL}
FROM ({EXPLODE_FEATURES_SQL}) f
"""


def _result_counts_sql(telemetry_sql: str) -> str:
    """Row counts of the history and the six result tables over one telemetry relation."""
    def over(sql: str) -> str:
        return sql.replace(TO_TELEMETRY_SQL, telemetry_sql)

    tables = {
        "telemetry": telemetry_sql,
        "decay_summary": over(HOURLY_DECAY_SQL),
        "hex_demand": over(HEX_DEMAND_PLANAR_SQL),
        "idle_alerts": over(LOW_RANGE_ALERTS_SQL),
        "station_crowding": over(STATION_CROWDING_SQL),
        "ghost_bikes": over(GHOST_BIKES_SQL),
        "station_churn": over(STATION_CHURN_SQL),
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) x" for name, sql in tables.items())


REFRESH_RESULT_TABLES_SQL = _result_counts_sql(TO_TELEMETRY_SQL)

STREAM_REFRESH_TABLES_SQL = _result_counts_sql(
    f"SELECT bike_id, ts, range_m, lon, lat, station_id FROM ({INGEST_SNAPSHOTS_SQL}) i"
)

SNAPSHOT_REFRESH_RUN_SQL = _result_counts_sql(
    f"""SELECT bike_id, ts, range_m, lon, lat, station_id FROM ({INGEST_SNAPSHOTS_SQL}) i
        WHERE minute = (SELECT max(minute) FROM ({LAND_RAW_SNAPSHOTS_SQL}) w)"""
)
