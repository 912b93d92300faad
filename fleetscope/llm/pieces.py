"""Subword pieces with merge-dropout: varied segmentations that decode to the same text.

Each word has an agenda of candidate merges, taken best score first. A candidate is skipped with
a given probability, decided by a keyed hash of the document, the word's place in it and the two
pieces, so one seed always gives the same pieces, on any machine and after any retry, and every
occurrence of a word draws for itself. Occurrences that skip none of the word's usual merges share
one segmentation. The agendas of a block's words advance together, one merge each per step; a very
long word has an agenda of its own.
Characters without a piece are written as bytes, so nothing is lost.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import mix, powers, span_hash, text_column

SPACE = "▁"  # how the vocabulary writes a space
DROPOUT = 0.1
# Longer words are segmented one by one.
LONG_WORD = 64
BLOCK_CHARS = 1_000_000
# Words whose draws are compared with their usual merges at once.
DRAWN_WORDS = 100_000
_SLOTS = 19  # bits of the merge table's index


def _mixed(h: int) -> int:
    """:func:`fleetscope.llm.textbytes.mix` of a single number."""
    h = (h ^ (h >> 30)) * 0xBF58476D1CE4E5B9 % 2**64
    h = (h ^ (h >> 27)) * 0x94D049BB133111EB % 2**64
    return h ^ (h >> 31)


class Vocabulary:
    """Pieces and merges of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = size = model.get_piece_size()
        # Characters without a piece are numbered past the vocabulary, so pairs need room for them.
        self.span = size + 0x110000
        as_byte = {model.piece_to_id(f"<0x{b:02X}>"): bytes([b]) for b in range(256)}
        self.byte_id = np.array(list(as_byte), np.int64)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        names = [model.id_to_piece(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not special[i] and i not in as_byte}
        self.raw = [as_byte.get(i, b"" if special[i] else names[i].replace(SPACE, " ").encode()) for i in range(size)]
        # Better merges have lower ranks.
        self.rank = np.full(size, np.iinfo(np.int32).max, np.int32)
        self.rank[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
        # Characters: their piece, or their byte if they have one byte; others are spelled out below.
        self.char = np.full(0x110000, -1, np.int32)
        self.char[:128] = self.byte_id[:128]
        for p, i in ids.items():
            if len(p) == 1:
                self.char[ord(" " if p == SPACE else p)] = i
        self.char[ord(SPACE)] = -1  # in a text, the sign itself must not read as a space
        self.merges = {ids[p[:k]] * self.span + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self._keys, self._merged = np.full((1 << _SLOTS) + 64, -1, np.int64), np.full((1 << _SLOTS) + 64, -1, np.int64)
        assert 2 * len(self.merges) < 1 << _SLOTS, "the vocabulary has more merges than the table holds"
        pairs = np.array(list(self.merges), np.int64)
        for pair, at in zip(pairs.tolist(), self._slot(pairs).tolist()):
            while self._keys[at] >= 0:
                at += 1
            self._keys[at], self._merged[at] = pair, self.merges[pair]

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self.span + right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or -1."""
        keys = self.pair(left, right)
        at = self._slot(keys)
        out = np.where(self._keys[at] == keys, self._merged[at], -1)
        more = np.flatnonzero((self._keys[at] != keys) & (self._keys[at] >= 0))
        while len(more):
            at[more] += 1
            seen = self._keys[at[more]]
            hit = seen == keys[more]
            out[more[hit]] = self._merged[at[more[hit]]]
            more = more[~hit & (seen >= 0)]
        return out

    def skipped(self, keys: np.ndarray, pairs: np.ndarray, dropout: float) -> np.ndarray:
        """Whether words with these keys skip the merges of these pairs."""
        return (mix(keys ^ mix(pairs.astype(np.uint64))) >> np.uint64(32)) < np.uint64(int(dropout * 2**32))

    def split(self, words: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of words of equal length (a row of characters' pieces each), and how many each has.

        Without dropout, also the merges made: the row and the pair of each.
        """
        n, width = words.shape
        if width > LONG_WORD:
            found = [self.split_long(w, int(k), dropout) for w, k in zip(words, keys)]
            pieces, counts = np.zeros((n, width), np.int32), np.array([len(p) for p, _ in found])
            pieces[np.arange(width) < counts[:, None]] = np.concatenate([p for p, _ in found])
            return pieces, counts, np.repeat(np.arange(n), [len(m) for _, m in found]), np.concatenate([np.array(m, np.int64) for _, m in found])
        never = np.iinfo(np.int32).max
        pieces, counts = np.zeros((n, width), np.int32), np.zeros(n, np.int64)
        merged_rows, merged_pairs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

        def ranks(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            made = self.merged(left, right)
            ok = made >= 0
            if dropout:
                ok &= ~self.skipped(keys[rows], self.pair(left, right), dropout)
            return np.where(ok, self.rank[made], np.int32(never))

        row, now = np.arange(n), words
        rank = ranks(np.repeat(row, width - 1), now[:, :-1].ravel(), now[:, 1:].ravel()).reshape(n, width - 1)
        while True:
            length = now.shape[1]
            at = rank.argmin(axis=1) if length > 1 else np.zeros(len(row), np.int64)
            done = rank[np.arange(len(row)), at] == never if length > 1 else np.ones(len(row), bool)
            pieces[row[done], :length], counts[row[done]] = now[done], length
            if done.all():
                return pieces, counts, np.concatenate(merged_rows), np.concatenate(merged_pairs)
            row, now, rank, at = row[~done], now[~done], rank[~done], at[~done]
            r = np.arange(len(row))
            made = self.merged(now[r, at], now[r, at + 1])
            if not dropout:
                merged_rows.append(row)
                merged_pairs.append(self.pair(now[r, at], now[r, at + 1]))
            keep = np.arange(length - 1) + (np.arange(length - 1) > at[:, None])
            now = np.take_along_axis(now, keep, 1)
            now[r, at] = made
            # The merged pair's own place goes; the pairs on both sides are candidates anew.
            rank = np.take_along_axis(rank, keep[:, : length - 2], 1)
            has = at > 0
            rank[r[has], at[has] - 1] = ranks(row[has], now[r[has], at[has] - 1], made[has])
            has = at < length - 2
            rank[r[has], at[has]] = ranks(row[has], made[has], now[r[has], at[has] + 1])

    def split_long(self, word: np.ndarray, key: int, dropout: float) -> tuple[list[int], list[int]]:
        """Pieces of one word, and the pairs merged, by a queue of candidates in order of rank."""
        limit = int(dropout * 2**32)
        pieces, end = word.tolist(), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        made = self.merged(word[:-1], word[1:])
        queue = [(int(self.rank[made[i]]), i, pieces[i], pieces[i + 1]) for i in np.flatnonzero(made >= 0).tolist()]
        heapq.heapify(queue)
        merged = []
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            # One of the two may have been merged with another piece since.
            if pieces[i] != left or j == end or pieces[j] != right:
                continue
            pair = left * self.span + right
            if limit and _mixed(key ^ _mixed(pair)) >> 32 < limit:
                continue
            merged.append(pair)
            pieces[i], pieces[j], after[i] = self.merges[pair], -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (m := self.merges.get(pieces[a] * self.span + pieces[b])) is not None:
                    heapq.heappush(queue, (int(self.rank[m]), a, pieces[a], pieces[b]))
        return [p for p in pieces if p >= 0], merged

    def segment(self, chars: np.ndarray, start: np.ndarray, size: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, ...]:
        """Pieces of words of any length: all pieces, each word's first and how many, and the merges as in :meth:`split`."""
        held, counts, merges = [np.empty(0, np.int32)], np.zeros(len(start), np.int64), [(np.empty(0, np.int64),) * 2]
        order = np.argsort(size, kind="stable")
        lengths = size[order]
        cuts = np.append(np.unique(lengths, return_index=True)[1], len(order))
        for at, to in zip(cuts[:-1], cuts[1:]):
            mine = order[at:to]
            text = chars[start[mine][:, None] + np.arange(lengths[at])]
            rows = self.char[text]
            # Characters without a piece get numbers past the vocabulary; no merge knows them.
            unknown = rows < 0
            rows[unknown] = self.size + text[unknown]
            got, n, merged_rows, pairs = self.split(rows, keys[mine], dropout)
            merges.append((mine[merged_rows], pairs))
            if unknown.any():
                lists = [np.concatenate([[p] if p < self.size else self.byte_id[list(chr(p - self.size).encode())] for p in g[:k].tolist()]) for g, k in zip(got, n)]
                n = np.array([len(x) for x in lists])
                held.append(np.concatenate(lists).astype(np.int32))
            else:
                held.append(got[np.arange(got.shape[1]) < n[:, None]])
            counts[mine] = n
        offsets = np.zeros(len(start), np.int64)
        offsets[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(held), offsets, counts, *(np.concatenate(m) for m in zip(*merges))

    def varied(self, which: np.ndarray, draw: np.ndarray, merged_words: np.ndarray, pairs: np.ndarray, dropout: float) -> np.ndarray:
        """Occurrences (of words ``which``) that skip one of their word's usual merges."""
        pairs = pairs[np.argsort(merged_words, kind="stable")]
        n = np.bincount(merged_words, minlength=which.max() + 1)
        first, out = np.cumsum(n) - n, []
        for at in range(0, len(which), DRAWN_WORDS):
            word = which[at : at + DRAWN_WORDS]
            ends = np.cumsum(n[word])
            own = np.repeat(np.arange(at, at + len(word)), n[word])
            pair = pairs[np.repeat(first[word] - (ends - n[word]), n[word]) + np.arange(ends[-1])]
            out.append(np.unique(own[self.skipped(draw[own], pair, dropout)]))
        return np.concatenate(out)

    def encode(self, texts: list[str], draws: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts, one after the other, and how many each text has."""
        joined = "".join(" " + t if t else "" for t in texts)
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])])
        space = chars == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]  # a word takes the spaces before it
        begins[first[:-1][np.diff(first) > 0]] = True
        start = np.flatnonzero(begins)
        size = np.diff(np.append(start, len(chars)))
        doc = np.searchsorted(first, start, "right") - 1
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mix(chars.astype(np.uint64)) * powers(len(chars))[0][: len(chars)], out=sums[1:])
        key = span_hash(sums, start, start + size)
        _, example, which = np.unique(key, return_index=True, return_inverse=True)
        found, offsets, counts, merged_words, pairs = self.segment(chars, start[example], size[example], key[example], 0.0)
        if dropout:
            place = np.arange(len(start)) - np.searchsorted(start, first)[doc]
            draw = mix(mix(draws.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))[doc] + place.astype(np.uint64))
            own = self.varied(which, draw, merged_words, pairs, dropout)
            more, more_offsets, more_counts, *_ = self.segment(chars, start[own], size[own], draw[own], dropout)
            which[own] = len(counts) + np.arange(len(own))
            offsets, counts = np.concatenate([offsets, len(found) + more_offsets]), np.concatenate([counts, more_counts])
            found = np.concatenate([found, more])
        n = counts[which]
        ends = np.cumsum(n)
        out = found[np.repeat(offsets[which] - (ends - n), n) + np.arange(ends[-1])]
        return out, np.bincount(doc, n, len(texts)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of pieces, without the space that encoding puts first."""
        return b"".join([self.raw[i] for i in ids])[1:].decode()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about a million characters, of whole texts."""
    at, size = 0, 0
    for i, n in enumerate(pc.binary_length(text_column(batch)).to_pylist()):
        if i > at and size + (n or 0) > BLOCK_CHARS:
            yield batch.slice(at, i - at)
            at, size = i, 0
        size += n or 0
    yield batch.slice(at)


def encode(docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Pieces of every text: ``doc_id, pieces, n_pieces, lossless``.

    ``model_file`` is a SentencePiece BPE model with byte fallback, readable by the driver, which
    ships it to the executors. ``lossless`` says that decoding gave the text back. Missing and
    empty texts have no pieces. A text's draws depend on its ``doc_id`` and the seed; rows
    without an id draw as id 0, and repeated rows get equal pieces. With ``dropout`` 0 every word
    has its one usual segmentation. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(SparkFiles.get(name))
        for part in (p for batch in batches for p in _parts(batch)):
            texts = [t or "" for t in text_column(part).to_pylist()]
            draws = np.array([(d or 0) % 2**62 for d in part.column(0).to_pylist()], np.int64)
            ids, counts = vocabulary.encode(texts, draws, dropout, seed)
            cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            plain = ids.tolist()
            right = [(vocabulary.decode(plain[a:b]) if b > a else "") == t for a, b, t in zip(cuts[:-1], cuts[1:], texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids)), pa.array(counts.astype(np.int32)), pa.array(right, pa.bool_())],
                names=["doc_id", "pieces", "n_pieces", "lossless"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, pieces array<int>, n_pieces int, lossless boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of encoded documents: ``doc_id, text``; missing pieces give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(SparkFiles.get(name))
        for batch in batches:
            texts = [vocabulary.decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "pieces").mapInArrow(run, "doc_id long, text string")
