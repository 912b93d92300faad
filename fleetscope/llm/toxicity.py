"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "i d i o t", "idiooot") is a noisy form of a plain one. Each
suspicious stretch of a text becomes a lattice of what every character may stand for, and the
Viterbi path that is likeliest under a character trigram model, counted over all documents,
gives the restored words. A logistic model over plain and restored words then scores the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import LOWER, SPACE, Block, blocks, parts, span_hash, text_column, words
from fleetscope.session import new_work_dir

# Standard deviations by which a word must lean to toxic texts to count.
TELLING = 6.0
PENALTY = 1.0
# Bits that stand for labelled ids: 4 MB however many there are.
ID_BITS = 2**25

# Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
# Costs in nats of what a writer does to disguise a word.
LOOKALIKE_COST, REPEAT_COST, SEPARATOR_COST, BREAK_COST = 1.0, 0.5, 0.3, 1.0

_LETTER, _SIGN, _INNER, _JOINT, _WORD = (np.zeros(256, bool) for _ in range(5))
_LETTER[97:123] = True
_SIGN[[ord(c) for c in LOOKALIKES]] = True
_INNER[[*b"0123456789@$"]] = True  # signs that do not end a sentence
_JOINT[[*b".-_*"]] = True
_WORD[97:123] = _WORD[128:] = True
# Symbols of the character model: 0 a border, 1-26 letters, 27 any other letter's byte.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123], _SYMBOL[128:] = np.arange(1, 27), 27
_N = 28


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N**3, np.int64)
    for batch in batches:
        for block in blocks(text_column(batch, "text")):
            s = _SYMBOL[LOWER[block.data]]
            if len(s) > 2:
                counts += np.bincount((s[:-2] * _N + s[1:-1]) * _N + s[2:], minlength=_N**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Costs (-log probability) of each symbol after two others, counted over all texts."""
    rows = docs.select("text").mapInArrow(_count_trigrams, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_N**3, 0.01)  # at most 28**3 rows reach the driver
    for r in rows:
        counts[r.gram] += r.n
    counts = counts.reshape(_N, _N, _N)
    return -np.log(counts / counts.sum(axis=2, keepdims=True)).ravel()


def restore(span: bytes, costs: list[float]) -> bytes:
    """The likeliest plain reading of a lower-case stretch of text; words are separated by spaces."""
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in span:
        ch = chr(c)
        emits, skip = [], None
        if _LETTER[c]:
            emits = [(c - 96, 0.0)]
        elif c >= 128:
            emits = [(27, 0.0)]
        elif ch in LOOKALIKES:
            emits = [(ord(x) - 96, LOOKALIKE_COST) for x in LOOKALIKES[ch]] + [(0, BREAK_COST)]
        else:
            emits, skip = [(0, 0.0)], SEPARATOR_COST
        new: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state, cost, path):
            if state not in new or cost < new[state][0]:
                new[state] = (cost, path)

        for (a, b), (cost, path) in states.items():
            for symbol, price in emits:
                if symbol == b and 0 < symbol < 27:
                    offer((a, b), cost + price + REPEAT_COST, path)
                if symbol or b:
                    offer((b, symbol), cost + price + costs[(a * _N + b) * _N + symbol], (path, symbol, c))
                else:
                    offer((a, b), cost + price, path)
            if skip is not None:
                offer((a, b), cost + skip, path)
        states = new
    _, path = min(((cost + costs[(a * _N + b) * _N], path) for (a, b), (cost, path) in states.items()), key=lambda s: s[0])
    out = bytearray()
    while path:
        path, symbol, c = path
        out.append(32 if symbol == 0 else c if symbol == 27 else symbol + 96)
    return bytes(out[::-1])


def suspicious_spans(block: Block) -> list[tuple[int, int, int]]:
    """Stretches that may hide a word, as (document in the block, start, end).

    These are words with a sign beside a letter, a letter twice running or letters set apart by
    marks, and runs of three or more single characters, letters among them.
    """
    data = LOWER[block.data]
    found = words(block)
    if len(data) < 3 or not len(found.start):
        return []
    letter = _LETTER[data]
    odd = np.zeros(len(data), bool)
    odd[:-1] |= _SIGN[data[:-1]] & letter[1:]
    odd[:-1] |= letter[:-1] & ((data[:-1] == data[1:]) | _INNER[data[1:]])
    odd[:-4] |= letter[:-4] & _JOINT[data[1:-3]] & letter[2:-2] & _JOINT[data[3:-1]] & letter[4:]
    at = np.flatnonzero(odd)
    inside = np.searchsorted(found.start, at, "right") - 1
    inside = np.unique(inside[(inside >= 0) & ~SPACE[data[at]]])
    spans = [(int(found.doc[w]), int(found.start[w]), int(found.end[w])) for w in inside]
    spelled = (found.end - found.start == 1) & (letter | _SIGN[data])[found.start]
    single = np.concatenate([[0], spelled.view(np.int8), [0]])
    step = np.diff(single)
    for a, b in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
        for d in range(found.doc[a], found.doc[b - 1] + 1):  # a run may touch several texts
            lo, hi = max(a, found.first[d]), min(b, found.first[d + 1])
            if hi - lo >= 3 and letter[found.start[lo:hi]].any():
                spans.append((int(d), int(found.start[lo]), int(found.end[hi - 1])))
    return spans


def word_features(block: Block, read) -> tuple[np.ndarray, np.ndarray]:
    """Documents and hashes of all plain words, then of the words ``read`` restores."""
    docs, hashes = [], []

    def add(b: Block, owner: np.ndarray) -> None:
        low = LOWER[b.data]
        plain = Block(b.rows, np.where(_WORD[low], low, np.uint8(32)), b.offsets)
        found = words(plain)
        docs.append(owner[found.doc])
        hashes.append(span_hash(plain.prefix(), found.start, found.end))

    add(block, np.arange(len(block.offsets) - 1))
    spans = suspicious_spans(block)
    if spans:
        low = LOWER[block.data]
        restored = [read(low[a:b].tobytes()) for _, a, b in spans]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in restored])])
        add(Block(block.rows, np.frombuffer(b"".join(restored), np.uint8), offsets), np.array([d for d, _, _ in spans]))
    return np.concatenate(docs), np.concatenate(hashes)


@dataclass
class Model:
    """Character costs, the words that count, their weights and the intercept."""

    costs: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def reader(self):
        costs = self.costs.tolist()
        return lru_cache(200_000)(lambda span: restore(span, costs))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic, text`` of every document with a label; few other texts are shuffled.

    Each labelled id sets one bit of a small bitmap, and only texts whose bit is set are moved. The
    join is a sorted one for any number of labels, so disk use stays the same share of the texts.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marked = labels.select(bucket.alias("bucket"), bit.alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    near = docs.select("doc_id", "text", bucket.alias("bucket"), bit.alias("bit")).join(F.broadcast(marked), "bucket")
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = near.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1)
    return likely.select("doc_id", "text").join(labels.hint("merge"), "doc_id").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> Model:
    """Fit a model on documents with a ``toxic`` label (0 or 1), those where ``use`` holds.

    The character model counts all of ``docs``. The classifier, a ridge logistic
    regression on the words that lean to toxic texts, learns from all labelled documents. Missing
    labels and ids are left out; with no labelled rows, or only one kind of label, every text gets
    the same score.
    """
    costs = character_model(docs)
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels if use is None else labels.where(use)
    model = Model(costs, np.zeros(0, np.uint64), np.zeros(0), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = model.reader()
        for batch in parts(batches):
            lists = []
            for block in blocks(text_column(batch)):
                doc, key = word_features(block, read)
                order = np.lexsort((key, doc))
                cuts = np.searchsorted(doc[order], np.arange(1, len(block.offsets) - 1))
                lists += [np.unique(k).view(np.int64) for k in np.split(key[order], cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["toxic", "words"])

    path = new_work_dir(docs.sparkSession, "toxicity-words")
    described = labelled_texts(docs, labels).mapInArrow(features, "toxic int, words array<long>")
    described.write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)
    total = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    rate = total.toxic / max(total.n, 1)
    seen = labelled.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    # How many standard deviations more toxic texts hold the word than chance would give.
    excess = (F.col("a") - rate * F.col("n")) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    keys = np.sort(seen.where(excess >= TELLING).select("word").toArrow().column(0).to_numpy().view(np.uint64))
    if not len(keys):
        return Model(costs, keys, np.zeros(0), float(np.log((total.toxic + 0.5) / (total.n - total.toxic + 0.5))))
    marks = CountVectorizerModel.from_vocabulary([str(k) for k in keys.view(np.int64)], "words", "features").setBinary(True)
    rows = marks.transform(labelled.select("toxic", F.col("words").cast("array<string>").alias("words"))).select("toxic", "features")
    fitted = LogisticRegression(labelCol="toxic", regParam=PENALTY / total.n, standardization=False, maxIter=200, tol=1e-9).fit(rows)
    return Model(costs, keys, fitted.coefficients.toArray(), float(fitted.intercept))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: the probability (0 to 1) that a text is toxic.

    Only the text counts. Missing and empty texts get the score of a text without telling words;
    rows with equal texts get equal scores. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = model.reader()
        for batch in batches:
            out = np.full(batch.num_rows, model.bias)
            for block in blocks(text_column(batch)):
                doc, key = word_features(block, read)
                if len(model.keys) and len(key):
                    place = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
                    hit = model.keys[place] == key
                    pairs = np.unique(doc[hit] * len(model.keys) + place[hit])
                    out[block.rows] += np.bincount(pairs // len(model.keys), model.weights[pairs % len(model.keys)], len(block.offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-out)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
