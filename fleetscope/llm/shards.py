"""Balanced contiguous shards: global prefix sums of sizes, cut at equal targets.

Documents keep the order of their ids. Each range of ids is summed on its own; the running
total of the ranges before it turns a range's own prefix sums into global ones. A document goes
to the shard in whose share of all bytes its middle byte lies, so shard sizes differ by at most
about one document. Only ids, sizes and checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.ranges import range_of, range_starts


def shard_by_bytes(docs: DataFrame, shards: int, order: str = "doc_id", size: Column | None = None, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous shards of nearly equal byte size.

    Returns the order column, ``size`` (UTF-8 bytes of ``text`` plus one for its separator,
    unless another size of at least 1 is given), the ``keep`` columns, ``shard`` (from 0) and
    ``slot``, the document's place in its shard, gapless from 0. Missing texts have size 1;
    rows without an id come first; rows with equal ids are placed by size and then by the
    ``keep`` columns. An empty table gives no rows; with fewer documents than shards, some
    shards stay empty. Other columns of ``docs`` are ignored.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1 if size is None else size
    starts = range_starts(docs.select(order), order)
    rows = docs.select(order, size.alias("size"), *keep).withColumn("_range", range_of(F.col(order), starts))
    kept = [c for c in rows.columns if c not in (order, "size", "_range")]

    totals = rows.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()  # one row per range
    before, all_bytes, all_rows = {}, 0, 0
    for t in sorted(totals, key=lambda t: t["_range"]):
        before[t["_range"]] = (all_bytes, all_rows)
        all_bytes, all_rows = all_bytes + t["bytes"], all_rows + t["rows"]
    # One entry per range; a missing range has no rows to look it up.
    count = max(before, default=-1) + 1
    offsets = F.from_json(F.lit(str([list(before.get(i, (0, 0))) for i in range(count)])), "array<array<bigint>>")
    mine = Window.partitionBy("_range").orderBy(F.col(order).asc_nulls_first(), "size", *kept).rowsBetween(Window.unboundedPreceding, 0)
    offset = F.get(offsets, F.col("_range"))
    placed = rows.withColumns({
        "_end": F.sum("size").over(mine) + F.get(offset, F.lit(0)),
        "_place": F.row_number().over(mine) + F.get(offset, F.lit(1)) - 1,
    })
    middle = F.col("_end") - F.col("size") + F.floor(F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(all_bytes, 1))).cast("int"))
    firsts = {r.shard: r.first for r in placed.groupBy("shard").agg(F.min("_place").alias("first")).collect()}  # one row per shard
    first = F.get(F.from_json(F.lit(str([firsts.get(i, 0) for i in range(shards)])), "array<bigint>"), F.col("shard"))
    return placed.select(order, "size", *kept, "shard", (F.col("_place") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, order: str = "doc_id") -> None:
    """Write whole documents below ``path``, one folder per shard; ids must be unique.

    The shuffle is left free to split a shard over several files, so no task holds a shard.
    """
    out = docs.join(assigned.select(order, "shard", "slot"), order)
    out.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
