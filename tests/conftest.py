"""Shared fixtures: one local Spark session and DuckDB connections over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and ``odd``, a small
copy with NULLs and repeated rows and keys) comes from the ``TEST_DATA_DIR`` environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "feed_snapshots", "vehicles", "stations")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetscope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fleetscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetscope-out-")


TELEMETRY_DDL = "bike_id string, ts timestamp, range_m double, lon double, lat double, station_id string"


def telemetry_frame(spark, rows):
    """A telemetry DataFrame from ``(bike_id, ts_text, range_m, station_id)`` rows at one point."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "bike_id string, ts string, range_m double, station_id string")
    return df.select(
        "bike_id",
        F.to_timestamp("ts").alias("ts"),
        "range_m",
        F.lit(-6.2603).alias("lon"),
        F.lit(53.3498).alias("lat"),
        "station_id",
    )
