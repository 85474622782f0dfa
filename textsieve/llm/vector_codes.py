"""Short codes for embedding vectors, and the tree that finds each part's nearest codebook entry.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest of a few dozen codebook entries for that position. The entries are
searched by a geometric near-neighbour access tree: every node has a few split
points, hangs each other entry below the split point nearest to it, and stores
between which distances from each split point the entries of each subtree lie.
If the ball around a searched part that reaches to its best entry so far misses
one of these ranges, the subtree can't hold a nearer entry nor an equally near one.

All components are integers. Only the ranges use rounded square roots, widened
by more than the rounding; which entry is nearest, and ties, are decided on
exact squared distances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.vectors import finite_rows, is_finite, scaled_integers, vector_length

SCALE = 256
LIMIT = 1 << 27  # squared distances over 64 components still fit into a long
SPLITS = 8  # split points of a node
SLACK = 1e-9  # relative, far more than square roots are rounded by


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    found = np.zeros((len(points), len(entries)), np.int64)
    for axis in range(points.shape[1]):
        found += (points[:, axis, None] - entries[None, :, axis]) ** 2
    return found


@dataclass
class _Node:
    splits: np.ndarray  # indexes of the entries that are split points
    low: np.ndarray | None = None  # least distance of each split point (rows) to each subtree's entries (columns)
    high: np.ndarray | None = None
    below: Sequence[_Node | None] = ()


class SplitTree:
    """Nearest-entry search over a codebook, an integer matrix with one entry a row."""

    def __init__(self, entries: np.ndarray):
        self.entries = np.asarray(entries, np.int64)
        self._top = self._grow(np.arange(len(self.entries)))

    def _grow(self, members: np.ndarray) -> _Node:
        if len(members) <= SPLITS:
            return _Node(members)
        # Split points lie far apart: each is the entry whose nearest earlier split point is farthest.
        chosen = [0]
        nearest = squared_distances(self.entries[members], self.entries[members[:1]])[:, 0]
        while len(chosen) < SPLITS:
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(self.entries[members], self.entries[members[chosen[-1:]]])[:, 0])
        splits, rest = members[np.sort(chosen)], np.delete(members, chosen)
        away = squared_distances(self.entries[rest], self.entries[splits])
        home, away = away.argmin(axis=1), np.sqrt(away)
        groups = [home == j for j in range(SPLITS)]
        return _Node(
            splits,
            np.stack([away[g].min(axis=0, initial=np.inf) for g in groups], axis=1),
            np.stack([away[g].max(axis=0, initial=-np.inf) for g in groups], axis=1),
            [self._grow(rest[g]) if g.any() else None for g in groups],
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, of equally near ones the lowest, and its squared distance."""
        points = np.asarray(points, np.int64)
        index = np.full(len(points), len(self.entries))
        squared = np.full(len(points), np.iinfo(np.int64).max)
        self._search(self._top, points, np.arange(len(points)), index, squared)
        return index, squared

    def _search(self, node: _Node, points: np.ndarray, rows: np.ndarray, index: np.ndarray, squared: np.ndarray) -> None:
        found = squared_distances(points[rows], self.entries[node.splits])
        home = found.argmin(axis=1)
        least, entry = found[np.arange(len(rows)), home], node.splits[home]
        better = (least < squared[rows]) | ((least == squared[rows]) & (entry < index[rows]))
        index[rows[better]], squared[rows[better]] = entry[better], least[better]
        if not node.below:
            return
        away = np.sqrt(found)
        # Below the nearest split point first: what is found there shrinks the ball for the other subtrees.
        for own in (True, False):
            for j, child in enumerate(node.below):
                if child is None:
                    continue
                tried = np.flatnonzero((home == j) == own)
                reach = np.sqrt(squared[rows[tried]])[:, None]
                slack = SLACK * (1 + away[tried] + reach)
                meets = (away[tried] - reach <= node.high[:, j] + slack) & (away[tried] + reach >= node.low[:, j] - slack)
                inside = tried[meets.all(axis=1)]
                if len(inside):
                    self._search(child, points, rows[inside], index, squared)


def fit_codebooks(table: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as integers: part position, entry, component.

    They begin as the parts of the vectors with the smallest keys, nulls last.
    In each round every part moves to its nearest entry, and each entry becomes
    the mean of its parts, rounded down; entries without parts stay. Fewer
    vectors give fewer entries, and repeated rows count each time. Vectors that
    aren't finite or don't have the column's most common length take no part.
    """
    length = vector_length(table, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    usable = table.where(is_finite(vector) & (F.size(vector) == length)).select(key, vector)
    first = [r[1] for r in usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()]
    start = scaled_integers(np.array(first, np.float64).reshape(len(first), length), SCALE, LIMIT)
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        # One number for each sum: of every entry's parts, by component, and last how many there are.
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [SplitTree(book) for book in books]
            total = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                _, values = finite_rows(batch.column(0), length)
                cut = scaled_integers(values, SCALE, LIMIT).reshape(-1, parts, width)
                for part, tree in enumerate(trees):
                    nearest, _ = tree.nearest(cut[:, part])
                    np.add.at(total[part, :, :width], nearest, cut[:, part])
                    total[part, :, width] += np.bincount(nearest, minlength=books.shape[1])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

        total = np.zeros((parts, books.shape[1], width + 1), np.int64)
        for place, value in table.select(vector).mapInArrow(sums, "place bigint, total bigint").groupBy("place").sum("total").collect():
            total.ravel()[place] = value
        count = total[:, :, width:]
        books = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)
    return books


def encode_vectors(table: DataFrame, books: np.ndarray, vector: str, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` with ``code``, two hex digits for each part (so at most 256 entries), and ``error``, the squared distance to what it stands for.

    Rows whose vector isn't finite, or isn't as long as those the codebooks were
    made from, are left out. Other columns of the table aren't read.
    """
    parts, entries, width = books.shape
    kept = table.select(*keep, F.col(vector).alias("__vector"))
    schema = table.select(*keep, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    if not entries:
        return table.sparkSession.createDataFrame([], schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in books]
        digits = np.array([f"{i:02x}" for i in range(entries)])
        for batch in batches:
            rows, values = finite_rows(batch.column(len(keep)), parts * width)
            cut = scaled_integers(values, SCALE, LIMIT).reshape(-1, parts, width)
            code, error = np.full(len(rows), "", f"<U{2 * parts}"), np.zeros(len(rows), np.int64)
            for part, tree in enumerate(trees):
                nearest, squared = tree.nearest(cut[:, part])
                code, error = np.char.add(code, digits[nearest]), error + squared
            taken = batch.take(pa.array(rows)).columns[: len(keep)]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(code.tolist(), pa.string()), pa.array(error)], names=[*keep, "code", "error"])

    return kept.mapInArrow(encode, schema)
