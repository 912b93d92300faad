"""Fill-in-middle: texts cut at two line ends and reordered, so that a model learns to fill gaps.

Cuts are drawn as ranks of line ends. Where a line ends is looked up in a learned index over all
line ends of a block of texts: straight segments predict an offset from its rank within a bounded
error, and a two-byte residual for each line end makes the prediction exact. The index takes a
quarter of the memory of the offsets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import blocks, text_column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Largest error of a segment, in bytes; residuals must fit 16 bits.
ERROR = 8192


@dataclass
class RankIndex:
    """Offsets by rank: segments (first rank, offset there, slope) and what each rank misses by."""

    first: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.start[at] + np.floor(self.slope[at] * (ranks - self.first[at])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of some ranks."""
        return self._predict(ranks) + self.residual[ranks]


def fit_ranks(offsets: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit segments to ascending offsets so that none is missed by more than ``error``.

    From its first rank on, a segment goes as far as one slope stays within the error of every
    offset; the slopes allowed so far narrow with each, and the range is looked at in growing steps.
    """
    segments, at, n = [], 0, len(offsets)
    while at < n:
        low, high, to, step = -np.inf, np.inf, at + 1, 256
        while to < n:
            ranks = np.arange(to, min(to + step, n))
            rise = (offsets[ranks] - offsets[at]).astype(np.float64)
            lows = np.maximum(np.maximum.accumulate((rise - error + 1) / (ranks - at)), low)
            highs = np.minimum(np.minimum.accumulate((rise + error - 1) / (ranks - at)), high)
            wrong = np.flatnonzero(lows > highs)
            fits = int(wrong[0]) if len(wrong) else len(ranks)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            to += fits
            if len(wrong):
                break
            step *= 2
        segments.append((at, offsets[at], (low + high) / 2 if to > at + 1 else 0.0))
        at = to
    first, start, slope = zip(*segments) if segments else ((), (), ())
    index = RankIndex(np.array(first, np.int64), np.array(start, np.int64), np.array(slope, np.float64), np.empty(0, np.int16))
    index.residual = (offsets - index._predict(np.arange(n))).astype(np.int16) if n else index.residual
    return index


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every text cut into prefix, middle and suffix at line ends, and put in a new order.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (code points) and
    ``output``. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    which leaves a text as it is. ``rate`` percent of the texts are reordered, ``suffix_first``
    percent of those as ``spm``; both, and the cuts, depend on the seed and the id alone, so equal
    ids draw alike and a missing id draws as an empty one. Missing texts count as empty; these and
    texts that already hold a marker stay plain. An empty table gives no rows; other columns are
    ignored. Texts are handled whole, a few megabytes at a time.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(text_column(batch)):
                part = ids.slice(block.rows.start, len(block.offsets) - 1)
                line_end = block.data == 10
                line_end[block.offsets[1:][np.diff(block.offsets) > 0] - 1] = True
                ends = np.concatenate([[0], np.flatnonzero(line_end) + 1])
                index = fit_ranks(ends)
                first = np.searchsorted(ends, block.offsets, "right") - 1  # rank of each text's start
                lines = np.diff(first)
                draws = np.array([_draws(i, seed) for i in part.to_pylist()], np.int64).reshape(-1, 4)
                cuts = np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1) + first[:-1, None]
                cuts = index.offsets(cuts.ravel()).reshape(-1, 2)
                begins = (block.data & 0xC0) != 0x80  # first bytes of characters
                rows = []
                for i, (a, d) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
                    b, c = cuts[i].tolist()
                    text = block.data[a:d].tobytes()
                    if not text or draws[i, 2] % 100 >= rate or any(m in text for m in marks):
                        rows.append(("plain", None, None, text))
                        continue
                    prefix, middle, suffix = text[: b - a], text[b - a : c - a], text[c - a :]
                    if draws[i, 3] % 100 < suffix_first:
                        form, out = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
                    else:
                        form, out = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
                    rows.append((form, int(np.count_nonzero(begins[a:b])), int(np.count_nonzero(begins[b:c])), b"".join(out)))
                form, prefix_chars, middle_chars, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(lines, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=names,
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that :func:`fill_in_middle` started from, rebuilt from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*(F.get(parts, i) for i in order))
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
