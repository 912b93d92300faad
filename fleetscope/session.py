"""Session settings and shared storage locations.

Every job that writes intermediate or result data does so below the folder the cluster names
in ``spark.checkpoint.dir``, which on a cluster is shared storage that survives the loss of
any executor. It is read from the running session; only when it is unset (a laptop or a test)
is a fresh local folder chosen and registered.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all fleet times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, set up if still unset."""
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        current = sc.getCheckpointDir()
        # setCheckpointDir adds one unique sub-folder; the shared folder is its parent.
        path = current.rstrip("/").rsplit("/", 1)[0] if current else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="fleetscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fleetscope/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, steps: list[Callable[[], None]]) -> None:
    """Run steps that don't need each other at the same time; an error in one is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            done.result()


def recommended_conf(
    total_cores: int, input_bytes: int, partition_bytes: int = 128 * 1024 * 1024, shuffled_share: float = 0.25
) -> dict[str, str]:
    """Settings sized for a cluster and an input volume, to pass to ``SparkSession.builder``.

    Columns that a query needs are a part of its input: ``shuffled_share`` says how much of it
    a shuffle moves. Partitions grow with the volume, up to 1 GB, since the driver keeps track of
    every pair of a map task and a shuffle partition. Adaptive execution coalesces small
    partitions, splits skewed ones and turns joins into broadcasts only after measuring a side.
    """
    partition_bytes = min(max(partition_bytes, input_bytes // 100_000), 1024**3)
    shuffle_partitions = max(2 * total_cores, math.ceil(input_bytes * shuffled_share / partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(16 * 1024 * 1024),
    }
