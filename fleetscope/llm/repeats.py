"""Exact removal of long passages that occur more than once, in one text or in several.

A passage is any 400-byte string. Sorting all suffixes of a corpus would move every byte many
times over, so suffixes are first put into buckets, and only buckets that may hold a repeat are
looked at:

1. Each 400-byte string has an anchor: its 100-byte substring with the smallest hash. Equal
   strings have equal anchors at equal places, so suffixes are bucketed by anchor.
2. Neighbouring suffixes with one anchor form a context. Contexts that occur twice as a whole are
   repeats throughout; an anchor with a single context has none. Both are settled from hashes.
3. Only where one anchor has different contexts do these travel, once each, and a task sorts the
   suffixes of some anchors. It first ranks a difference-cover sample of them, then sorts one
   bucket of suffixes at a time: by their ends, and by the sample's ranks where these tie.

Texts that occur twice as a whole count as one text and are removed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import Block, blocks, mix, span_hash, text_column
from fleetscope.session import new_work_dir

LENGTH = 400
ANCHOR = 100
# Buckets with more contexts are spread over tasks suffix by suffix.
BUCKET_CONTEXTS = 50_000
# Any two positions reach members of COVER, modulo PERIOD, by one common step of 0 to PERIOD - 1.
PERIOD, COVER = 7, (0, 1, 3)
# Suffixes sorted at a time, more only if they begin with the same eight bytes.
BUCKET_SUFFIXES = 262_144
# Bytes of texts, and of contexts, that a task works on at a time: every byte takes some ten numbers.
_TASK_BYTES = 1024 * 1024


def _contexts(block: Block) -> tuple[np.ndarray, ...]:
    """All contexts of a block: document, anchor's hash, its place, first and last suffix, context's hash."""
    n, window = len(block.data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix = block.prefix()
    at = np.arange(n - ANCHOR + 1)
    hashes = span_hash(prefix, at, at + ANCHOR)
    # The place fills the lower half, so ties between equal anchors go to the first.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    padded = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, window)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - LENGTH + 1
    anchor = (np.minimum(right[:count], left[window - 1 : window - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.ones(count + 1, bool)
    for end in block.offsets[1:]:
        valid[max(0, end - LENGTH + 1) : end] = False  # these would run into the next text
    valid[-1] = False
    step = np.diff(np.concatenate([[False], valid]).astype(np.int8))
    new = np.flatnonzero(valid[:count] & ((step[:count] == 1) | (anchor != np.concatenate([[-1], anchor[:-1]]))))
    stops = np.flatnonzero(step == -1)
    last = np.minimum(np.append(new[1:], count), stops[np.searchsorted(stops, new, "right")] if len(new) else stops[:0]) - 1
    doc = np.searchsorted(block.offsets, new, "right") - 1
    whole = mix(span_hash(prefix, new, last + LENGTH) + (anchor[new] - new).astype(np.uint64))
    return doc, hashes[anchor[new]], anchor[new], new, last, whole


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size, checksum, and the hashes of its anchors and contexts."""
    for batch in batches:
        for block in blocks(text_column(batch), _TASK_BYTES):
            doc, key, _, _, _, whole = _contexts(block)
            n = len(block.offsets) - 1
            cuts = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
            shas = [hashlib.sha256(block.data[a:b]).hexdigest() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            lists = (pa.ListArray.from_arrays(cuts, pa.array(x.view(np.int64))) for x in (key, whole))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.rows.start, n), pa.array(np.diff(block.offsets)), pa.array(shas), *lists], names=["doc_id", "n_bytes", "sha", "keys", "wholes"])


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, np.int64) if x is None else np.array(x, np.int64) for x in column.to_pylist()]


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts asked for (``asked``: their numbers in the text), with their bytes."""
    for batch in batches:
        asked, crowded = _lists(text_column(batch, "asked")), _lists(text_column(batch, "crowded"))
        for block in blocks(text_column(batch), _TASK_BYTES):
            doc, key, _, low, high, _ = _contexts(block)
            first = np.searchsorted(doc, np.arange(len(block.offsets)))
            mine = [first[d] + asked[block.rows.start + d] for d in range(len(block.offsets) - 1)]
            wide = np.concatenate([np.isin(asked[block.rows.start + d], crowded[block.rows.start + d]) for d in range(len(mine))])
            at = np.concatenate(mine)
            if not len(at):
                continue
            text = [block.data[a : b + LENGTH].tobytes() for a, b in zip(low[at], high[at])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc[at] + block.rows.start)), pa.array(key[at].view(np.int64)), pa.array(low[at] - block.offsets[doc[at]]), pa.array(wide), pa.array(text, pa.binary())],
                names=["sha", "key", "low", "crowded", "bytes"],
            )


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all contexts, their borders, and every suffix's context, place in it and start."""
    parts = [np.frombuffer(b.as_buffer(), np.uint8) for b in table.column("bytes").combine_chunks()]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    n = np.diff(offsets) - LENGTH + 1
    context = np.repeat(np.arange(len(parts)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.concatenate(parts), offsets, context, place, offsets[context] + place


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(32)) | second


def _shared(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, which, n = np.unique(values, return_inverse=True, return_counts=True)
    return n[which] > 1


def _cover_ranks(words: np.ndarray) -> np.ndarray:
    """Order of the 393-byte strings at the sample's positions, from the 8-byte words everywhere.

    A row holds one period's members, so a step of whole periods is a step of rows. Each pass joins
    two ranks of overlapping or touching strings: 8, 15, 29, 57, 113, 225 and 393 bytes.
    """
    rows = len(words) // PERIOD
    ranks = _ranks(words[: rows * PERIOD].reshape(rows, PERIOD)[:, COVER].ravel()).reshape(rows, len(COVER))
    for step in (1, 2, 4, 8, 16, 24):
        later = np.zeros_like(ranks)
        later[: max(0, rows - step)] = ranks[step:]
        ranks = _ranks(_pairs(ranks, later).ravel()).reshape(ranks.shape)
    return ranks


def _repeated_starts(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the 400-byte strings that start at ``start`` are there more than once."""
    padded = np.concatenate([data, np.zeros(2 * PERIOD + 8, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(words)]
    ranks = _cover_ranks(words)
    column = np.full(PERIOD, -1)
    column[list(COVER)] = range(len(COVER))

    again = np.zeros(len(start), bool)
    order = np.argsort(words[start])
    heads = words[start[order]]
    borders = np.unique(np.searchsorted(heads, heads[::BUCKET_SUFFIXES]))
    for low, high in zip(borders, np.append(borders[1:], len(heads))):
        bucket = order[low:high]
        ends = _pairs(_ranks(heads[low:high]), _ranks(words[start[bucket] + LENGTH - 8]))
        tied = _shared(ends)
        bucket, ends = bucket[tied], _ranks(ends[tied])
        for step in range(PERIOD):
            period, member = np.divmod(start[bucket] + step, PERIOD)
            sampled = column[member] >= 0
            rank = ranks[period[sampled], column[member[sampled]]]
            again[bucket[sampled]] |= _shared(_pairs(ends[sampled], rank))
    return again


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated suffixes of whole anchors; rows come sorted by anchor."""

    def repeated(table: pa.Table) -> pa.RecordBatch:
        data, _, context, place, start = _joined(table)
        again = np.concatenate([[False], _repeated_starts(data, start), [False]])
        joined = np.concatenate([[False], context[1:] == context[:-1], [False]])
        start = np.flatnonzero(again[1:-1] & ~(again[:-2] & joined[:-1]))
        end = np.flatnonzero(again[1:-1] & ~(again[2:] & joined[1:]))
        low = table.column("low").to_numpy()[context[start]]
        return pa.RecordBatch.from_arrays([table.column("sha").combine_chunks().take(pa.array(context[start])), pa.array(low + place[start]), pa.array(low + place[end])], names=["sha", "from", "to"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > _TASK_BYTES:
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last bucket may go on
            if cut:
                yield repeated(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
    if held and sum(b.num_rows for b in held):
        yield repeated(pa.Table.from_batches(held))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of crowded anchors with the hash of its 400 bytes."""
    for batch in batches:
        if batch.num_rows:
            data, offsets, context, place, at = _joined(pa.Table.from_batches([batch]))
            hashes = span_hash(Block(slice(0, 0), data, offsets).prefix(), at, at + LENGTH)
            start = text_column(batch, "low").to_numpy()[context] + place
            yield pa.RecordBatch.from_arrays([text_column(batch, "sha").take(pa.array(context)), pa.array(start), pa.array(hashes.view(np.int64))], names=["sha", "from", "suffix"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed byte ranges of each text and the checksum of what is left."""
    for batch in batches:
        full, runs = _lists(text_column(batch, "full")), text_column(batch, "runs").to_pylist()
        spans, shas, removed = [], [], []
        for block in blocks(text_column(batch), _TASK_BYTES):
            doc, _, _, low, high, _ = _contexts(block)
            first = np.searchsorted(doc, np.arange(len(block.offsets)))
            for d, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                row = block.rows.start + d
                at = first[d] + full[row]
                change = np.zeros(b - a + 1, np.int32)
                np.add.at(change, low[at] - a, 1)
                np.add.at(change, high[at] - a + LENGTH, -1)
                for run in runs[row] or ():
                    change[run["from"]] += 1
                    change[run["to"] + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans.append([{"start": int(s), "end": int(e)} for s, e in edge.reshape(-1, 2)])
                shas.append(hashlib.sha256(block.data[a:b][~gone]).hexdigest())
                removed.append(int(gone.sum()))
        ranges = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), ranges, pa.array(shas, pa.string()), pa.array(removed, pa.int64())], names=["sha", "removed", "kept_sha256", "n_removed"])


def repeated_passages(docs: DataFrame, bucket_contexts: int = BUCKET_CONTEXTS) -> DataFrame:
    """Bytes of every text that a repeated 400-byte string covers.

    Returns ``doc_id, n_bytes, n_removed, removed, kept_sha256``: ``removed`` lists the maximal
    covered ranges of UTF-8 bytes (end exclusive), and the checksum is that of the other bytes,
    joined. Every occurrence is covered, the first included; strings are judged on the texts as
    given and never cross from one to the next. Missing texts count as empty; texts under 400
    bytes lose nothing. Repeated ids keep a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    work = new_work_dir(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    survey = stored(docs.mapInArrow(_survey, "doc_id long, n_bytes long, sha string, keys array<long>, wholes array<long>"), "survey")
    texts = survey.groupBy("sha").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    # One row for each distinct text; a text that occurs twice still counts against others.
    once = survey.join(texts.select("sha", "doc_id", "copies"), ["sha", "doc_id"]).unionByName(
        survey.join(texts.where("doc_id IS NULL").select("sha", "copies"), "sha")
    ).dropDuplicates(["sha"])
    anchors = stored(once.select("sha", "copies", F.posexplode(F.arrays_zip("keys", "wholes")).alias("at", "c")).select("sha", "copies", "at", "c.keys", "c.wholes"), "anchors")

    contexts = anchors.groupBy("keys", "wholes").agg(F.count("*").alias("n"), F.min(F.struct("sha", "at")).alias("sender"))
    buckets = contexts.groupBy("keys").agg(F.count("*").alias("contexts"), F.sum("n").alias("all")).where("all > 1")
    contexts = stored(contexts.join(buckets.select("keys", "contexts"), "keys"), "contexts")
    full = anchors.where("copies = 1").join(contexts.where("n > 1").select("keys", "wholes"), ["keys", "wholes"]).groupBy("sha").agg(F.collect_list("at").alias("full"))
    sent = contexts.where("contexts > 1").select("sender.sha", "sender.at", (F.col("contexts") > bucket_contexts).alias("crowded"))
    asked = sent.groupBy("sha").agg(F.array_sort(F.collect_list("at")).alias("asked"), F.collect_list(F.when(F.col("crowded"), F.col("at"))).alias("crowded"))

    # Texts are found again by checksum; of equal texts, the one with the smallest id.
    named = docs.withColumn("sha", F.sha2("text", 256)).alias("d")

    def with_text(wanted: DataFrame) -> DataFrame:
        wanted = wanted.join(texts.select("sha", F.col("doc_id").alias("rep")), "sha").alias("w")
        return named.join(wanted, (F.col("d.sha") == F.col("w.sha")) & F.col("d.doc_id").eqNullSafe(F.col("w.rep"))).drop(F.col("w.sha"))

    moved = stored(with_text(asked).select("sha", "text", "asked", "crowded").mapInArrow(_send, "sha string, key long, low long, crowded boolean, bytes binary"), "moved")
    near = moved.where("NOT crowded").repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "sha string, from long, to long")
    spread = moved.where("crowded").mapInArrow(_spread, "sha string, from long, suffix long")
    twice = spread.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix")
    runs = near.unionByName(spread.join(twice, "suffix", "left_semi").select("sha", "from", F.col("from").alias("to")))
    runs = runs.groupBy("sha").agg(F.collect_list(F.struct("from", "to")).alias("runs"))

    touched = full.join(runs, "sha", "full_outer").join(texts.where("copies = 1").select("sha"), "sha")
    cut = stored(with_text(touched).select("sha", "text", "full", "runs").mapInArrow(_cut, "sha string, removed array<struct<start: long, end: long>>, kept_sha256 string, n_removed long"), "cut").dropDuplicates(["sha"])
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    result = survey.select("doc_id", "n_bytes", "sha").join(texts.select("sha", "copies"), "sha").join(cut, "sha", "left")
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return result.select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))).otherwise(F.coalesce("removed", none)).alias("removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
    )
