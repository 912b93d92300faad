"""Benchmark decontamination that also catches questions whose numbers and names were changed.

Numbers, names and units become typed placeholders, so a re-parameterised question keeps its
template. Every window of five template words of a document is looked up among the benchmark's
windows; a document and an item that share most of the item's windows are then checked for slot
consistency: each value of the item must stand for one value throughout an occurrence. Every place
where the item may occur is judged by itself, so several variants in one text do not blur each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import LOWER, Block, Words, blocks, mix, shingle_hashes, span_hash, text_column, words

WINDOW = 5
SIMILARITY = 0.8
# Up to this many benchmark windows are sent to every task as a filter; beyond it, all windows are joined.
FILTER_WINDOWS = 2_000_000

UNITS = "mm cm m km in ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs ms hz khz mhz ghz w kw mw kwh v a j kj cal kcal pa kpa bar mph kph percent % $ usd eur gbp dollars dollar euros euro cents meters metres meter metre kilometers kilometres miles mile feet foot inches inch grams kilograms pounds ounces liters litres seconds minutes hours days weeks months years degrees".split()

# Numbers written as words.
NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion half twice".split()

_DIGIT, _UPPER, _LOWERCASE, _END = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58], _UPPER[65:91], _LOWERCASE[97:123] = True, True, True
_END[[*b".,;:!?)\"'"]] = True
_NUMBER, _NAME, _UNIT = (mix(np.array([i], np.uint64))[0] for i in (101, 102, 103))

WINDOWS_SCHEMA = "copy long, key long, at int, slots array<long>"


def hash_words(listed: list[str]) -> np.ndarray:
    """Sorted hashes of single words, as :func:`template` computes them."""
    block = next(blocks(pa.array(listed)))
    return np.sort(span_hash(block.prefix(), block.offsets[:-1], block.offsets[1:]))


_UNIT_HASHES, _NUMBER_HASHES = hash_words(UNITS), hash_words(NUMBER_WORDS)


def _listed(value: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes[np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)] == value


def template(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's value hash, its template hash, and whether it is a slot.

    Case and one closing punctuation mark are ignored. A word with a digit and a number word are
    numbers; any other capitalised word is a name. At the start of a sentence it need not be one, but
    then it has the same value in a copy.
    """
    data = block.data
    if not len(found.start):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    last = data[found.end - 1]
    end = found.end - (_END[last] & (found.end - found.start > 1))
    value = span_hash(block.prefix(LOWER[data]), found.start, end)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = (digits[end] > digits[found.start]) | _listed(value, _NUMBER_HASHES)
    second = data[np.minimum(found.start + 1, len(data) - 1)]
    name = _UPPER[data[found.start]] & _LOWERCASE[second] & (end - found.start > 1) & ~number
    unit = _listed(value, _UNIT_HASHES)
    shape = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, value)))
    return value, shape, number | name | unit


def template_windows(keep: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of every text, those with a key in ``keep`` if it is given: ``id, copy, key, at, slots``.

    ``copy`` is a hash of the whole text, which tells the texts of a repeated id apart. The key of a
    window is that of its template; a window of nothing but slots, as in any table of numbers, has
    none to recognise and gets the key of its values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = None
        if keep is not None:
            marks = np.zeros(1 << 22, bool)
            marks[(keep & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(text_column(batch)):
                found = words(block)
                value, shape, slot = template(block, found)
                keys = shingle_hashes(shape, WINDOW)
                filled = np.concatenate([[0], np.cumsum(slot)])
                bare = filled[WINDOW:] - filled[:-WINDOW] == WINDOW
                keys[bare] = mix(shingle_hashes(value, WINDOW)[bare])
                own = found.doc[: len(keys)] == found.doc[WINDOW - 1 :]
                if keep is not None:
                    own &= marks[(keys & np.uint64((1 << 22) - 1)).astype(np.int64)]
                at = np.flatnonzero(own)
                if keep is not None and len(at):
                    place = np.minimum(np.searchsorted(keep, keys[at]), len(keep) - 1)
                    at = at[keep[place] == keys[at]]
                if not len(at):
                    continue
                near = at[:, None] + np.arange(WINDOW)
                filled, values = slot[near], value[near].view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
                slots = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[filled]))
                doc = found.doc[at]
                copy = span_hash(block.prefix(), block.offsets[:-1], block.offsets[1:])[doc]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(doc + block.rows.start)), pa.array(copy.view(np.int64)), pa.array(keys[at].view(np.int64)), pa.array((at - found.first[doc]).astype(np.int32)), slots],
                    names=["id", "copy", "key", "at", "slots"],
                )

    return run


def changed_slots(key: np.ndarray, at: np.ndarray, item_at: np.ndarray, slots: np.ndarray, item_slots: np.ndarray, size: int) -> int | None:
    """Slot values that differ in the closest occurrence of an item in a text; none if no occurrence passes.

    Each row is a window of the text and an equal one of the item: key, places, and values padded
    with 0. Words may be added or missing inside an occurrence: around each possible place, every
    window of the item is taken where it lies nearest.
    """
    order = np.lexsort((at - item_at, item_at))
    item_at, slots, item_slots = item_at[order], slots[order], item_slots[order]
    shift = (at[order] - item_at).astype(np.int64)
    shift -= shift.min()
    keys, which, copies = np.unique(key[order], return_inverse=True, return_counts=True)
    needed = int(np.ceil(SIMILARITY * size - 1e-9))
    if len(keys) < needed:
        return None
    # An occurrence lacks so few windows that it must hold one of these, the rarest.
    rare = np.zeros(len(keys), bool)
    rare[np.argsort(copies, kind="stable")[: len(keys) - needed + 1]] = True
    width = int(shift.max()) + 1
    line = item_at * width + shift
    places, first, n = np.unique(item_at, return_index=True, return_counts=True)
    best = None
    for home in np.unique(shift[rare[which]]):
        after = np.clip(np.searchsorted(line, places * width + home), first, first + n - 1)
        before = np.maximum(after - 1, first)
        near = np.where(np.abs(shift[before] - home) <= np.abs(shift[after] - home), before, after)
        gap = np.abs(shift[near] - home)
        nearest = np.full(len(keys), width)
        np.minimum.at(nearest, which[near], gap)
        # All windows, or else only the nearest that make up the share: others may belong to another variant.
        for reach in (width, np.partition(nearest, needed - 1)[needed - 1]):
            mine = near[gap <= reach]
            filled = item_slots[mine] != 0
            pairs = set(zip(item_slots[mine][filled].tolist(), slots[mine][filled].tolist()))
            changed = sum(a != b for a, b in pairs)
            # Windows of nothing but slots have no template to recognise, only their values.
            if min(len({a for a, _ in pairs}), len({b for _, b in pairs})) >= SIMILARITY * len(pairs) and not (changed and filled.all()):
                best = changed if best is None else min(best, changed)
                break
        if best == 0:
            break
    return best


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        changed = []
        for hits, size in zip(batch.column(3), batch.column(4).to_pylist()):
            key, at, item_at, *lists = hits.values.flatten()
            padded = []
            for values in lists:
                n = values.value_lengths().to_numpy()
                padded.append(np.zeros((len(n), WINDOW), np.int64))
                padded[-1][np.arange(WINDOW) < n[:, None]] = values.flatten().to_numpy()
            changed.append(changed_slots(key.to_numpy(), at.to_numpy(), item_at.to_numpy().astype(np.int64), *padded, size))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(changed, pa.int32())], names=["doc_id", "item_id", "share", "changed_slots"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, share, changed_slots``.

    ``share`` is the part of the item's distinct windows that the document holds (0.8 or more),
    without those of nothing but numbers, names and units unless they are half of the item or more;
    ``changed_slots`` counts slot values that differ between the item and its closest occurrence,
    0 for a verbatim copy. Missing and empty texts, and items of fewer than five words, match
    nothing. Rows without an id are ignored on both sides; texts with one id are judged one by one
    and the closest is reported. Other columns are ignored. An empty table on either side gives no
    rows.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    windows = items.mapInArrow(template_windows(None), f"id long, {WINDOWS_SCHEMA}").distinct()
    plain = (F.size("slots") < WINDOW).cast("int")
    windows = windows.withColumn("_plain", F.avg(plain).over(Window.partitionBy("id", "copy"))).where((plain == 1) | (F.col("_plain") <= 0.5)).drop("_plain").checkpoint()
    keys = windows.select("key").distinct()
    keep = None
    if keys.limit(FILTER_WINDOWS + 1).count() <= FILTER_WINDOWS:
        keep = np.sort(np.array([r.key for r in keys.toLocalIterator()], np.int64).view(np.uint64))
        if not len(keep):
            keep = np.zeros(1, np.uint64)
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = rows.mapInArrow(template_windows(keep), f"id long, {WINDOWS_SCHEMA}").withColumnRenamed("id", "doc_id").distinct()

    windows = windows.select(F.col("id").alias("item_id"), F.col("copy").alias("item_copy"), "key", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    sizes = windows.groupBy("item_id", "item_copy").agg(F.count_distinct("key").alias("size"))
    pairs = hits.join(windows, "key").groupBy("doc_id", "copy", "item_id", "item_copy")
    shared = pairs.agg(F.collect_list(F.struct("key", "at", "item_at", "slots", "item_slots")).alias("hits")).join(sizes, ["item_id", "item_copy"])
    shared = shared.withColumn("share", F.size(F.array_distinct("hits.key")) / F.col("size")).where(F.col("share") >= SIMILARITY)
    judged = shared.select("doc_id", "item_id", "share", "hits", "size").mapInArrow(_judged, "doc_id long, item_id long, share double, changed_slots int")
    closest = judged.where("changed_slots IS NOT NULL").groupBy("doc_id", "item_id").agg(F.min(F.struct("changed_slots", (-F.col("share")).alias("share"))).alias("best"))
    return closest.select("doc_id", "item_id", (-F.col("best.share")).alias("share"), "best.changed_slots")
