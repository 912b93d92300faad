"""Compaction of the day-partitioned history: few files per day instead of one or more per run.

A day is replaced from a complete copy, which a log names together with the files that it
replaces. Whatever moment a run is stopped at, each day's rows are then either still in its own
files or in that copy, and the next run picks them up there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.plans.history import HISTORY_SCHEMA
from fleetscope.session import shared_dir
from fleetscope.sources.tables import read_or_empty

TARGET_BYTES = 128 * 1024**2
# One row per replaced file. A row without a day says that the job ended.
LOG_SCHEMA = "job int, copy string, day date, file string"


def stored_files(spark: SparkSession, target: str) -> DataFrame:
    """The data files of a day-partitioned history that hold rows: ``day, file, bytes, rows``."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(target)
    file = history.groupBy("day", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    return file.agg(F.count("*").alias("rows"))


def copy_days(spark: SparkSession, target: str, days: list, stopped: DataFrame, copy: str) -> None:
    """Write the rows of these days to a new folder, those of a stopped job's days from its copy."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(target).where(F.col("day").isin(days))
    earlier = stopped.select("copy", "day").distinct().collect()  # one row per day
    if earlier:
        history = history.withColumn("file", F.col("_metadata.file_name")).join(stopped.select("day", "file"), ["day", "file"], "left_anti").drop("file")
        saved = spark.read.schema(HISTORY_SCHEMA).parquet(earlier[0].copy)
        history = history.unionByName(saved.where(F.col("day").isin([r.day for r in earlier])))
    history.write.partitionBy("day").parquet(copy)


def replace_days(spark: SparkSession, target: str, copy: str, name: str, target_bytes: int) -> None:
    """Put the rows of a copy in the place of their days, in files called ``name`` and a number."""
    # A little above the target, as rows in order take less space than in the copy.
    parts = F.greatest(F.lit(1), F.floor(F.sum("bytes") / (1.25 * target_bytes)))
    sizes = stored_files(spark, copy).groupBy("day").agg(parts.alias("parts"))
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(copy).join(F.broadcast(sizes), "day")  # one row per day
    rows = rows.withColumn("part", F.pmod(F.xxhash64("run_id", "bike_id", "ts"), "parts")).repartition("day", "part")
    (
        rows.drop("part", "parts").sortWithinPartitions("day", "fetched_at", "bike_id")
        .write.partitionBy("day")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.output.basename", name)
        .mode("overwrite")
        .parquet(target)
    )


def compact_history(spark: SparkSession, target: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's files; return ``day, rows, files_before, files_after`` of every stored day.

    A day ends with at most one file per started ``target_bytes``. Days without files newer than
    their last compaction are left alone, and so are rows without a day. Repeated rows stay
    repeated. One job may write to the history at a time. After a stopped run, readings may be
    appended, but compact again before reading the history or deleting from it.
    """
    shared_dir(spark)
    log = f"{target.rstrip('/')}/_compactions"
    before = stored_files(spark, target).checkpoint()

    jobs = read_or_empty(spark, log, LOG_SCHEMA)
    last = jobs.agg(F.max("job")).first()[0] or 0
    latest = jobs.where(F.col("job") == last)
    placed = before.where(F.col("file").startswith(f"merged-{last}-")).select("day").distinct()
    ended = latest.where("day IS NULL").count() > 0
    stopped = latest.where(F.lit(not ended)).join(placed, "day", "left_anti").checkpoint()

    new = F.count_if(~F.col("file").startswith("merged-"))
    grown = before.where("day IS NOT NULL").groupBy("day").agg(F.count("*").alias("files"), new.alias("new")).where("files > 1 AND new > 0")
    days = [r.day for r in grown.select("day").union(stopped.select("day")).distinct().collect()]  # one row per day
    if days:
        copy = f"{target.rstrip('/')}/_copies/{uuid.uuid4().hex}"  # kept as long as the history itself
        copy_days(spark, target, days, stopped, copy)
        replaced = spark.createDataFrame([(d,) for d in days], "day date").join(before, "day", "left")
        # One file, so that it is there as a whole or not at all.
        replaced.select(F.lit(last + 1).alias("job"), F.lit(copy).alias("copy"), "day", "file").coalesce(1).write.mode("append").parquet(log)
        replace_days(spark, target, copy, f"merged-{last + 1}", target_bytes)
        spark.createDataFrame([(last + 1, copy, None, None)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        path = spark._jvm.org.apache.hadoop.fs.Path(copy)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    after = stored_files(spark, target).groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("files_after"))
    files = before.groupBy("day").agg(F.count("*").alias("files_before"))
    joined = after.join(files.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left")
    return joined.select("day", "rows", F.coalesce("files_before", F.lit(0)).alias("files_before"), "files_after")
