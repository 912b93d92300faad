"""Near-duplicate documents: MinHash with tensored banding, links confirmed on whole shingle sets.

1. Every text becomes its set of distinct five-word shingles. Texts with equal sets are one
   class from here on, so copies cost nothing more.
2. A few small collections of minhashes are computed per class. A table key joins the hashes of
   two collections; 12 collections give 66 tables from only 36 minhashes.
3. Classes that share a key, directly or through others, form a candidate cluster.
4. Inside a cluster, sets are compared exactly. Large clusters are cut into blocks, and each pair
   of blocks is one task's work; only links that join parts not yet joined leave a task.
5. Components of the confirmed links are the groups of near-duplicates.

There are as many collections of 3 hashes as it takes for two texts of the least similarity to
share a key with probability 0.9998 (12 for 0.85, 16 for 0.8); more similar ones do almost surely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.llm.textbytes import blocks, mix, parts, shingle_hashes, text_column, word_hashes, words
from fleetscope.session import new_work_dir

SHINGLE = 5
PERCENT = 85
HASHES = 3
# Chance that two texts of the least similarity share no key.
MISSED = 0.00025
# Shingles of one block of a cluster; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000


def collections(percent: int) -> int:
    """How many collections find texts of this similarity: two must agree in all their hashes."""
    same = (percent / 100) ** HASHES
    return next(n for n in count(2) if (1 - same) ** n + n * same * (1 - same) ** (n - 1) <= MISSED)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    for block in blocks(texts):
        found = words(block)
        hashes = word_hashes(block, found)
        runs = shingle_hashes(hashes, SHINGLE)
        for at, to in zip(found.first[:-1], found.first[1:]):
            if to - at >= SHINGLE:
                yield np.unique(runs[at : to - SHINGLE + 1])
            elif to > at:
                yield shingle_hashes(hashes[at:to], int(to - at)) ^ np.uint64(to - at)
            else:
                yield np.empty(0, np.uint64)


def _table_keys(shingles: np.ndarray, number: int) -> np.ndarray:
    """One key per pair of collections."""
    lowest = np.array([mix(shingles ^ seed).min() for seed in mix(np.arange(1, number * HASHES + 1, dtype=np.uint64))]).reshape(number, HASHES)
    mixed = lowest[:, 0]
    for i in range(1, HASHES):
        mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + lowest[:, i])
    pairs = np.array(list(combinations(range(number), 2)))
    return mix(mixed[pairs[:, 0]] * np.uint64(3) + mixed[pairs[:, 1]] + np.arange(len(pairs), dtype=np.uint64))


def _described(batches: Iterator[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        sizes, digests, keys = [], [], []
        for s in shingle_sets(text_column(batch)):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            keys.append(_table_keys(s, number).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        sets = [s.tobytes() for s in shingle_sets(text_column(batch))]
        kept = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], names=[*(n for n in batch.schema.names if n != "text"), "shingles"])


def _links(group: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks of a cluster (or within one), as few as join the same parts."""
    ids, own = group.column("doc_id").to_numpy(), group.column("block").to_numpy()
    sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in group.column("shingles").combine_chunks()]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, own, sizes, sets = ids[order], own[order], sizes[order], [sets[i] for i in order]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=np.int64)
    part = np.arange(len(sets))
    across = own[0] != own[-1] or len(np.unique(own)) > 1
    found = []
    for i in range(len(sets) - 1):
        # Sizes ascend, and a much larger set cannot be similar enough.
        to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if to <= i + 1:
            continue
        rest = slice(i + 1, to)
        open_ = part[rest] != part[i]
        if across:
            open_ &= own[rest] != own[i]
        if not open_.any():
            continue
        mine = tokens[offsets[i] : offsets[i + 1]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[tokens[offsets[i + 1] : offsets[to]]], offsets[i + 1 : to] - offsets[i + 1])
        marked[mine] = 0
        for j in np.flatnonzero(open_ & (100 * shared >= percent * (sizes[i] + sizes[rest] - shared))) + i + 1:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                found.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``.

    Words are split at white space and compared with A-Z lower-cased. Documents are linked when
    their shingle sets have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` marks that one document of each group.
    A text of one to four words is a single shingle. Missing and empty texts have no shingles and
    stay alone. Rows with equal ids stay as they are and share a component if their texts match;
    a row without an id is kept, alone. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    work = new_work_dir(spark, "near-duplicates")
    number = collections(percent)
    docs.mapInArrow(lambda batches: _described(batches, number), "doc_id long, n_shingles long, digest binary, keys array<long>").write.parquet(f"{work}/described")
    described = spark.read.parquet(f"{work}/described")

    # One class for each distinct set, named by its smallest id. Table keys are moved only here.
    usable = described.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    first = F.min(F.struct("doc_id", "n_shingles", "keys")).alias("first")
    usable.groupBy("digest").agg(first).select("digest", F.col("first.doc_id").alias("class"), "first.n_shingles", "first.keys").write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")
    buckets = classes.select(F.col("class").alias("doc_id"), F.explode("keys").alias("key"))
    firsts = buckets.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    # A class and the first classes of all its buckets belong together; each needs one link, to their smallest.
    stars = buckets.join(firsts, "key").groupBy("doc_id").agg(F.min("first").alias("lowest"), F.collect_set("first").alias("firsts"))
    stars = stars.select("lowest", F.explode(F.array_union(F.array("doc_id"), "firsts")).alias("member")).where("member <> lowest").distinct()
    clusters = components(stars, "member", "lowest")
    # A repeated id may name several classes.
    clusters = clusters.join(classes.groupBy(F.col("class").alias("id")).agg(F.sum("n_shingles").alias("n_shingles")), "id")

    # Cut clusters into blocks; every pair of blocks is compared in one task.
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    texts = docs.join(members.withColumnRenamed("id", "doc_id"), "doc_id")
    sets = texts.select("doc_id", "component", "block", "blocks", "text").mapInArrow(_sets, "doc_id long, component long, block int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = sets.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = paired.groupBy("component", "low", "high").applyInArrow(lambda group: _links(group, percent), "a long, b long")

    joined = components(links, "a", "b").select(F.col("id").alias("class"), "component")
    groups = classes.select("digest", "class").join(joined, "class", "left").select("digest", F.coalesce("component", "class").alias("component"))
    out = described.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
