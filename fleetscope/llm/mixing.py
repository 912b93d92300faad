"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read up to ``passes`` times. A document
finishes at the virtual time at which its source has served all words up to its end: the cumulative
words divided by the source's target. All queues thus run at speeds in proportion to their targets,
and each has its share when virtual time is 1. Sorting by finish time merges the queues into one
sequence in which every stretch holds the sources in the right proportion; it ends at the total
budget, where the documents then being served are cut.

Neither the shuffled order of a source nor the merged sequence is sorted in one task. Both are cut
into ranges (of the shuffling hash, of the finish time) and joined by running totals of the ranges,
so one source may hold nearly all documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Rows that one range of an order holds on average, and the most ranges.
RANGE_ROWS, MOST_RANGES = 1000, 65_536


def share_out(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5, passes: int = 2) -> dict[str | None, float]:
    """Words to take from every source: ``share`` of all words, divided by weight.

    No source gives more than ``passes`` times its words; what it can't give goes to the others by
    their weights, until no target is too high. Computed in fractions, so sums are exact.
    """
    budget = min(Fraction(share).limit_denominator(10**6), passes) * sum(sizes.values())
    targets: dict[str | None, Fraction] = {}
    open_ = {s for s in sizes if weights[s] > 0}
    while open_:
        level = (budget - sum(targets.values())) / sum(Fraction(weights[s]) for s in open_)
        full = {s for s in open_ if level * Fraction(weights[s]) >= passes * sizes[s]}
        if not full:
            targets |= {s: level * Fraction(weights[s]) for s in open_}
            break
        targets |= {s: Fraction(passes * sizes[s]) for s in full}
        open_ -= full
    return {s: float(targets.get(s, 0)) for s in sizes}


def _running_total(rows: DataFrame, group: list[str], bucket: str, value: str, order: list, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the group before a row.

    Buckets must follow the order. Rows are summed within a bucket, and buckets within a group,
    each by its total.
    """
    totals = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_end", F.sum(value).over(inside))
    return summed.join(offsets, [*group, bucket]).withColumn(name, F.col("_offset") + F.col("_end") - F.col(value)).drop("_end", "_offset")


def queues(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = 1.5, passes: int = 2, seed: int = 0) -> DataFrame:
    """Every document with its place in its source's shuffled queue and the source's target.

    Returns ``doc_id, source, size`` (words of the text; missing texts have none), ``source_size``,
    ``target``, ``source_no`` and ``served``, the words before it in its queue. ``weights`` names
    a weight for each source, or lists weights that sources take in turn, in code point order with
    a missing source last. One row per source comes to the driver: sources are what a mix is
    configured by. Equal ids are ordered by size. An empty table gives no rows; other columns of
    ``docs`` are ignored. The table is written to the shared folder, so texts are read once.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")

    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    if not isinstance(weights, Mapping):
        weights = {r.source: weights[i % len(weights)] for i, r in enumerate(found)}
    targets = share_out({r.source: r["size"] for r in found}, weights, share, passes)
    table = spark.createDataFrame(
        [(i, r.source, r["size"], targets[r.source], min(MOST_RANGES, math.ceil(r.rows / RANGE_ROWS))) for i, r in enumerate(found)],
        "source_no int, _source string, source_size long, target double, _ranges int",
    )
    placed = sizes.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # The hash's upper 32 bits as a number from 0 to 2 ** 32 - 1 give the range.
    placed = placed.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    upper = F.shiftrightunsigned("_draw", 32)
    placed = placed.withColumn("_range", F.shiftright(upper * F.col("_ranges"), 32))
    order = [upper, "_draw", "doc_id", "size"]
    served = _running_total(placed, ["source_no"], "_range", "size", order, "served")
    served.select("doc_id", "source", "size", "source_size", "target", "source_no", "served").write.parquet(f"{path}/queues")
    return spark.read.parquet(f"{path}/queues")


def mix(queued: DataFrame, passes: int = 2) -> DataFrame:
    """The mixed sequence: one row for each time a document of :func:`queues` is taken.

    Returns ``doc_id, source_no, served``, ``pass`` (from 0), ``finish`` (virtual time), ``position``
    (words of the sequence before it) and ``words``, which is less than the document's size only for
    the last document of a source. Read in order of ``position``, it is the training order. Documents
    without words are never taken.
    """
    copies = queued.where("size > 0 AND target > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"))
    begin = F.col("pass") * F.col("source_size") + F.col("served")
    copies = copies.withColumn("_begin", begin).where(F.col("_begin") < F.col("target"))
    # Whole words: the last document's share is rounded up here, and the total budget ends the sequence.
    copies = copies.withColumns({
        "finish": (F.col("_begin") + F.col("size")) / F.col("target"),
        "words": F.least(F.col("size"), F.ceil(F.col("target") - F.col("_begin"))),
    })
    known = copies.agg(F.count("*").alias("rows")).first()
    targets = queued.groupBy("source_no").agg(F.max("target").alias("target")).collect()  # one row per source
    budget = math.floor(math.fsum(r.target for r in targets) + 1e-6)
    ranges = max(1, min(MOST_RANGES, math.ceil(known.rows / RANGE_ROWS)))
    # Sources run at speeds in proportion to their targets, so equal times hold equal numbers of words.
    copies = copies.withColumn("_time", F.least(F.floor(F.col("finish") * ranges), F.lit(ranges)))
    whole = copies.withColumn("_all", F.lit(0))
    placed = _running_total(whole, ["_all"], "_time", "words", ["finish", "source_no", "pass", "served"], "position")
    cut = F.least(F.col("words"), F.lit(budget) - F.col("position"))
    return placed.withColumn("words", cut).where("words > 0").select("doc_id", "source_no", "served", "pass", "finish", "position", "words")


def taken_words(queued: DataFrame, mixed: DataFrame) -> DataFrame:
    """Every document of :func:`queues` with ``taken``, the words that the mix takes of it in all."""
    per_document = mixed.groupBy("source_no", "served").agg(F.sum("words").alias("_taken"))
    joined = queued.join(per_document, ["source_no", "served"], "left")
    # Documents without words share the place of the one after them.
    return joined.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long")).drop("_taken")


def write_mix(docs: DataFrame, mixed: DataFrame, path: str, files: int) -> None:
    """Write the texts in mixed order, in ``files`` ranges of the sequence; ids must be unique.

    Every row holds the document's columns and ``position``, ``pass`` and ``words``.
    """
    docs.join(mixed.select("doc_id", "pass", "position", "words"), "doc_id").repartitionByRange(files, "position").sortWithinPartitions("position").write.parquet(path)
