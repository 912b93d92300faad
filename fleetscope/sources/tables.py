"""Declared schemas of the input tables and the table read/write primitives.

Inputs are columnar (Parquet) so that filters and column selections reach the scan. Result
tables are written with a ``format`` of the caller's choosing and pass-through options, so a
document store or a table format with a Spark connector can replace Parquet without code
changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Feed readings as appended by each fetch: one row per vehicle listed in one snapshot.
READINGS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("bike_id", T.StringType()),
    T.StructField("last_updated_dt", T.StringType()),
    T.StructField("current_range_meters", T.DoubleType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("station_id", T.StringType()),
    T.StructField("vehicle_type_id", T.StringType()),
    T.StructField("is_reserved", T.BooleanType()),
    T.StructField("is_disabled", T.BooleanType()),
    T.StructField("current_fuel_percent", T.DoubleType()),
])

# The six-column telemetry table every analysis works on.
TELEMETRY_SCHEMA = T.StructType([
    T.StructField("bike_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("range_m", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("station_id", T.StringType()),
])

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named table below a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table (``readings``, ``feed_snapshots``, ``vehicles``, ``stations``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def append_table(df: DataFrame, target: str, format: str = "parquet", **options) -> None:
    """Append rows to a table; repeated rows are kept (no de-duplication)."""
    df.write.format(format).options(**options).mode("append").save(target)


def replace_table(df: DataFrame, target: str, format: str = "parquet", **options) -> None:
    """Replace a result table in full; an empty input writes an empty table with its schema."""
    df.write.format(format).options(**options).mode("overwrite").save(target)


def read_table(spark: SparkSession, target: str, format: str = "parquet", **options) -> DataFrame:
    """Scan a whole result table for serving, without a store-added ``_id`` column."""
    df = spark.read.format(format).options(**options).load(target)
    return df.drop("_id") if "_id" in df.columns else df


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table with a declared schema; empty while its folder does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
