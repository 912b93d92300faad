"""Connected components of a link table, as Spark jobs whose steps are written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import shared_dir


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest id reachable from every id that has a link: ``id, component``.

    Each round gives an id the smallest label among its neighbours, then replaces labels by their
    own labels, so long chains shrink quickly. Rounds go on until no label changes. Links are
    undirected; repeated links and links from an id to itself are harmless, links with a missing
    end are left out. No links give no rows.
    """
    shared_dir(links.sparkSession)  # checkpoints need the shared folder
    both = links.where(F.col(first).isNotNull() & F.col(second).isNotNull()).select(F.inline(F.array(
        F.struct(F.col(first).alias("id"), F.col(second).alias("other")),
        F.struct(F.col(second).alias("id"), F.col(first).alias("other")),
    ))).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        pulled = labels.join(near, "id").select("id", F.least("component", "near").alias("via"), F.col("component").alias("old"))
        jumps = labels.select(F.col("id").alias("via"), F.col("component").alias("jump"))
        new = pulled.join(jumps, "via").select("id", F.least("via", "jump").alias("component"), "old").checkpoint()
        changed = new.where("component <> old").limit(1).count()
        labels = new.select("id", "component")
        if not changed:
            return labels
