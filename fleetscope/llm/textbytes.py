"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are handled in blocks of a megabyte: one pass finds every word (a run of bytes other
than white space), and a polynomial prefix sum gives each word a 64-bit hash without a Python
loop. Operators built on this work on whole texts of any length; a block always holds whole
documents, so its size is bounded by ``BLOCK_BYTES`` or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1024 * 1024

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(count, base, dtype=np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 to n and their inverses; lengths are rounded up so few are kept."""
    count = max(BLOCK_BYTES + 1, 1 << (n + 1).bit_length()) if n > BLOCK_BYTES else BLOCK_BYTES + 1
    return _powers(count)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Whole documents: their joined bytes and the first byte of each (one more than documents)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def prefix(self, data: np.ndarray | None = None) -> np.ndarray:
        """Polynomial prefix sums; :func:`span_hash` turns two of them into a string's hash."""
        data = self.data if data is None else data
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0][: len(data)], out=sums[1:])
        return sums


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end); equal strings have equal hashes."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix) - 1)[1][start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a block: byte range, document (index in the block) and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # one more than documents


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole documents; a missing text counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield Block(slice(at, to), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def words(block: Block) -> Words:
    """Every word of the block; white space is the space and the bytes 9 to 13."""
    inside = np.zeros(len(block.data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[block.data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A word may run over a border between documents where neither side has white space.
    cut = block.offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(block.data))])
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)] if len(cut) else cut
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    first = np.searchsorted(start, block.offsets)
    doc = np.repeat(np.arange(len(block.offsets) - 1), np.diff(first))
    return Words(start, end, doc, first)


def word_hashes(block: Block, found: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased unless told otherwise."""
    prefix = block.prefix(LOWER[block.data] if lower else block.data)
    return span_hash(prefix, found.start, found.end)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words that starts at a word; the last ``size - 1`` are missing."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, one for each block of texts, so that results are bounded too."""
    for batch in batches:
        for block in blocks(text_column(batch)):
            yield batch.slice(block.rows.start, block.rows.stop - block.rows.start)
