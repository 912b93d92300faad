"""Language-model scores: a log-bilinear model, trained with noise-contrastive estimation.

Every word of the training texts is counted. The most frequent words are outcomes of their own;
the others share outcomes by their ending, and a word's count gives its part of such a class, so
every word, seen or not, has a probability and all probabilities add up to one. How often one
outcome follows another, over all training texts, is what the model learns from: the vector of
the previous word, times a matrix, predicts the vector of the next.

Tables that grow with the corpus (word counts) stay in Spark. The driver holds the model and the
table of transitions between outcomes. Both grow with the corpus, but slowly: the number of outcomes
follows the logarithm of its size, and training draws every kind of transition about twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import LOWER, Block, Words, blocks, text_column, word_hashes, words
from fleetscope.session import new_work_dir

# Outcomes: first the classes of less frequent words, then a text's end (also the context of its
# first word), then the frequent words.
ENDINGS = 128
END, FIRST_WORD = ENDINGS, ENDINGS + 1
# Frequent words for each doubling of the corpus.
WORDS_PER_DOUBLING = 40
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 250_000
SMOOTHING = 0.1
# Words whose counts every task knows; the counts of others are joined.
KNOWN_WORDS = 50_000


def _endings(block: Block, found: Words) -> np.ndarray:
    """Class of a word by its last two bytes."""
    low = LOWER[block.data]
    last = low[found.end - 1].astype(np.int64)
    second = np.where(found.end - found.start > 1, low[np.maximum(found.end - 2, 0)], 0)
    return (last * 31 + second) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        word, ending, n = (np.concatenate(x) for x in zip(*held))
        word, first, place = np.unique(word, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(np.bincount(place, n).astype(np.int64))], names=["word", "ending", "n"])

    for batch in batches:
        for block in blocks(text_column(batch, "text"), 1024 * 1024):
            found = words(block)
            word, first, n = np.unique(word_hashes(block, found), return_index=True, return_counts=True)
            held.append((word, _endings(block, found)[first], n))
            size += len(word)
            if size > HELD_WORDS:
                yield merged()
                held, size = [], 0
    if size:
        yield merged()


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _outcomes(block: Block, found: Words, keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outcomes of all tokens, ends included: their context, themselves, and their document."""
    at, frequent = _lookup(keys, hashes)
    own = np.where(frequent, FIRST_WORD + at, _endings(block, found))
    n = len(block.offsets) - 1
    tokens = np.full(len(own) + n, END)
    tokens[np.arange(len(own)) + found.doc] = own
    doc = np.repeat(np.arange(n), np.diff(found.first) + 1)
    before = np.concatenate([[END], tokens[:-1]])  # a text's first word follows the end before it
    return before, tokens, doc


@dataclass
class Model:
    """Frequent words, vectors, and the statistics of all words by class."""

    keys: np.ndarray
    context: np.ndarray
    mapping: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    known: np.ndarray  # most frequent words, sorted, and their counts
    known_counts: np.ndarray
    class_total: np.ndarray  # denominators of words in their class
    tokens: int  # training tokens, distinct ones, and texts
    distinct: int
    texts: int

    def log_probabilities(self) -> np.ndarray:
        """Normalised log10 probability of every outcome (column) after every other (row)."""
        s = (self.context @ self.mapping) @ self.word.T + self.bias
        s -= s.max(axis=1, keepdims=True)
        return ((s - np.log(np.exp(s).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def train(before: np.ndarray, after: np.ndarray, n: np.ndarray, size: int, width: int = 24, batch: int = 4096, noise: int = 256, rate: float = 0.1, seed: int = 7) -> tuple[np.ndarray, ...]:
    """Vectors of a log-bilinear model of ``n`` transitions, by noise-contrastive estimation.

    Each step tells a batch of true transitions from words drawn at their overall frequency; all
    contexts of a batch share the drawn words, so a step is a few matrix products. There are twice
    as many draws as kinds of transitions, and at least 200 batches.
    """
    rng = np.random.default_rng(seed)
    context, word = rng.normal(0, 0.1, (size, width)), rng.normal(0, 0.1, (size, width))
    mapping, frequency = np.eye(width), (np.bincount(after, n, size) + SMOOTHING) / (n.sum() + SMOOTHING * size)
    bias = np.log(frequency)
    squares = [np.full_like(p, 1e-3) for p in (context, mapping, word, bias)]
    cumulative, drawn = np.cumsum(n) / max(n.sum(), 1), np.cumsum(frequency)
    offset = np.log(noise * frequency)  # log of how likely noise gives a word

    def descend(i: int, parameter: np.ndarray, gradient: np.ndarray) -> None:
        squares[i] += gradient**2
        parameter += rate * gradient / np.sqrt(squares[i])

    for _ in range(max(200, 2 * len(n) // batch) if len(n) else 0):
        at = np.minimum(np.searchsorted(cumulative, rng.random(batch)), len(n) - 1)
        v, w = before[at], after[at]
        z = np.minimum(np.searchsorted(drawn, rng.random(noise)), size - 1)
        r = context[v]
        predicted = r @ mapping
        true = 1 - 1 / (1 + np.exp(-((predicted * word[w]).sum(1) + bias[w] - offset[w])))
        false = -1 / (1 + np.exp(-(predicted @ word[z].T + bias[z] - offset[z])))
        d_predicted = true[:, None] * word[w] + false @ word[z]
        d_word, d_context, d_bias = np.zeros_like(word), np.zeros_like(context), np.bincount(w, true, size) + np.bincount(z, false.sum(0), size)
        np.add.at(d_word, w, true[:, None] * predicted)
        np.add.at(d_word, z, false.T @ predicted)
        np.add.at(d_context, v, d_predicted @ mapping.T)
        d_mapping = r.T @ d_predicted
        for i, (p, g) in enumerate(((context, d_context), (mapping, d_mapping), (word, d_word), (bias, d_bias))):
            descend(i, p, g / batch)
    return context, mapping, word, bias


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Count all words of ``docs`` and train a model on all their transitions.

    Returns the model and the table of counts: ``word`` (a hash) and ``n``.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "word-counts")
    docs.select("text").mapInArrow(_count_words, "word long, ending int, n long").groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    frequent = top[: WORDS_PER_DOUBLING * int(total.n).bit_length()]
    keys = np.sort(np.array([r.word for r in frequent], np.int64).view(np.uint64))
    known, n = np.array([r.word for r in top], np.int64).view(np.uint64), np.array([r.n for r in top], np.int64)
    order = np.argsort(known)
    texts = docs.count()

    # What the classes of less frequent words hold.
    class_n, class_v = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_n[r.ending], class_v[r.ending] = r.n, r.v
    for r in frequent:
        class_n[r.ending] -= r.n
        class_v[r.ending] -= 1

    size = FIRST_WORD + len(keys)

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, np.int64)
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                found = words(block)
                before, after, _ = _outcomes(block, found, keys, word_hashes(block, found))
                cells += np.bincount(before * size + after, minlength=size * size)
        seen = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(cells[seen])], names=["cell", "n"])

    table = docs.select("text").mapInArrow(transitions, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
    cell = table.column("cell").to_numpy()
    vectors = train(cell // size, cell % size, table.column("n").to_numpy(), size)
    model = Model(keys, *vectors, known[order], n[order], class_n + SMOOTHING * (class_v + 1), int(total.n) + texts, int(total.v) + (texts > 0), texts)
    return model, counts.select("word", "n")


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Log10 probability of every text: ``doc_id, n_tokens, n_known, base_score, score``.

    Tokens are words, A-Z lower-cased, and one end per text. ``base_score`` is that of a smoothed
    word-frequency model on the same counts. Missing and empty texts are an end alone. Rows are
    scored one by one, so repeated ids keep a row each; other columns are ignored.
    """
    base_total = np.log10(model.tokens + SMOOTHING * (model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after_each = model.log_probabilities()
        class_total = np.log10(model.class_total)
        for batch in batches:
            for block in blocks(text_column(batch)):
                found = words(block)
                hashes = word_hashes(block, found)
                before, tokens, doc = _outcomes(block, found, model.keys, hashes)
                n = len(block.offsets) - 1
                own = tokens[np.arange(len(hashes)) + found.doc]
                at, known = _lookup(model.known, hashes)
                # A word's count, where this task knows it: the same term in both scores.
                part = np.zeros(len(hashes))
                if known.any():
                    part[known] = np.log10(model.known_counts[at[known]] + SMOOTHING)
                shared = np.bincount(found.doc, part, n)
                in_class = own < ENDINGS
                size = np.bincount(doc, minlength=n)
                end = np.log10(model.texts + SMOOTHING)
                base = shared + end - size * base_total
                ours = np.bincount(doc, after_each[before, tokens], n) + np.bincount(found.doc[in_class], part[in_class] - class_total[own[in_class]], n)
                rest = np.flatnonzero(~known)
                cuts = np.searchsorted(found.doc[rest], np.arange(n + 1)).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rest].view(np.int64)))
                n_known = np.bincount(found.doc[known], minlength=n) + (model.texts > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, n), pa.array(size), pa.array(n_known), pa.array(base), pa.array(ours), rare],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    path = new_work_dir(docs.sparkSession, "scored")
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    more = rare.groupBy("row").agg(F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_part"))
    filled = scored.join(more, "row", "left").withColumns({"_known": F.coalesce("_known", F.lit(0)), "_part": F.coalesce("_part", F.lit(0.0))})
    return filled.select("doc_id", "n_tokens", (F.col("n_known") + F.col("_known")).alias("n_known"), (F.col("base_score") + F.col("_part")).alias("base_score"), (F.col("score") + F.col("_part")).alias("score"))
