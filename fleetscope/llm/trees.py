"""Gradient-boosted regression trees for binary outcomes, fitted by Spark on all rows of a table.

Several outcomes are learned side by side. For every level of a tree, each task adds up gradients by
node, column and bin of values; only these sums, whose size does not depend on the number of rows,
reach the driver, which chooses the splits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

ROUNDS = 40
DEPTH = 3
RATE = 0.3
PENALTY = 1.0


@dataclass
class BoostedTrees:
    """Trees of fixed depth; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of outcome 1 for each row."""
        score = np.full(len(x), self.base)
        for column, cut, value in self.trees:
            score += value[_leaf(x, column, cut, DEPTH)]
        return 1 / (1 + np.exp(-score))


def _leaf(x: np.ndarray, column: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Where each row stands among the nodes of one level."""
    node, rows = np.zeros(len(x), int), np.arange(len(x))
    for _ in range(depth):
        node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
    return node - (2**depth - 1)


def _binned(cuts: list[np.ndarray], block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x, y = block
    return np.column_stack([np.searchsorted(edges, c, "left") for edges, c in zip(cuts, x.T)]).astype(np.uint8), y


def _counts(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.stack([(block[1] == 1).sum(axis=0), (block[1] >= 0).sum(axis=0)])


def _start(base: np.ndarray, block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    return *block, np.tile(base, (len(block[1]), 1))


def _gradients(column: np.ndarray, cut: np.ndarray, level: int, width: int, block: tuple[np.ndarray, ...]) -> np.ndarray:
    """Sums of first and second derivatives by outcome, node, column and bin."""
    x, y, score = block
    out = np.empty((2, y.shape[1], x.shape[1], 2**level * width))
    p = 1 / (1 + np.exp(-score))
    used = y >= 0
    for m in range(y.shape[1]):
        first = _leaf(x, column[m], cut[m], level) * width
        for c in range(x.shape[1]):
            for i, value in enumerate(((y - p) * used, p * (1 - p) * used)):
                out[i, m, c] = np.bincount(first + x[:, c], value[:, m], 2**level * width)
    return out.reshape(2, y.shape[1], x.shape[1], 2**level, width)


def _grown(column: np.ndarray, cut: np.ndarray, value: np.ndarray, block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    x, y, score = block
    return x, y, score + np.column_stack([v[_leaf(x, c, k, DEPTH)] for c, k, v in zip(column, cut, value)])


def fit(blocks: RDD, cuts: list[np.ndarray]) -> list[BoostedTrees]:
    """Trees for every outcome, from blocks ``(x, y)`` of rows; there must be at least one block.

    ``y`` has a column for each outcome: 0, 1, or -1 where a row does not count. ``cuts`` are the
    ascending values, fewer than 255, at which each column of ``x`` may be split.
    """
    width = max(map(len, cuts)) + 1
    binned = blocks.map(partial(_binned, cuts))
    ones, rows = binned.map(_counts).treeReduce(np.add)
    base = np.log((ones + 0.5) / (rows - ones + 0.5))
    fitted = [BoostedTrees(float(b)) for b in base]
    models = np.arange(len(base))[:, None]
    scored, before = binned.map(partial(_start, base)).persist(StorageLevel.MEMORY_AND_DISK), None
    for _ in range(ROUNDS):
        column, cut = np.zeros((len(base), 2**DEPTH - 1), int), np.full((len(base), 2**DEPTH - 1), width)
        for level in range(DEPTH):
            g, h = scored.map(partial(_gradients, column, cut, level, width)).treeReduce(np.add).transpose(0, 1, 3, 2, 4)
            if before is not None:
                before.unpersist()
                before = None
            left_g, left_h = g.cumsum(axis=-1), h.cumsum(axis=-1)
            all_g, all_h = left_g[..., -1:], left_h[..., -1:]
            gains = left_g**2 / (left_h + PENALTY) + (all_g - left_g) ** 2 / (all_h - left_h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gains = gains.reshape(*gains.shape[:2], -1)
            best = gains.argmax(axis=-1)
            best[gains.max(axis=-1) <= 1e-9] = width - 1  # the last bin of a column: all rows go left
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            column[:, nodes], cut[:, nodes] = best // width, best % width
        at = (models, np.arange(2 ** (DEPTH - 1)), best // width, best % width)
        total = (models, np.arange(2 ** (DEPTH - 1)), best // width, 0)
        sums = [np.stack([left[at], whole[total] - left[at]], axis=-1).reshape(len(base), -1) for left, whole in ((left_g, all_g), (left_h, all_h))]
        value = RATE * sums[0] / (sums[1] + PENALTY)
        for m, model in enumerate(fitted):
            edges = [cuts[c][k] if k < len(cuts[c]) else np.inf for c, k in zip(column[m], cut[m])]
            model.trees.append((column[m], np.array(edges, float), value[m]))
        before, scored = scored, scored.map(partial(_grown, column, cut, value)).persist(StorageLevel.MEMORY_AND_DISK)
    before.unpersist()
    scored.unpersist()
    return fitted
