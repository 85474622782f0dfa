"""Exact search for the highest inner products by reading sorted lists only.

Every block of vectors keeps one list for each dimension, sorted by component.
A search reads all lists from their favourable end, in step. Where a list has
been read to bounds what every vector not yet met there can add, so each
vector has an upper bound on its score and, with the far end of the list, a
lower bound. Reading stops once few vectors are left whose upper bound reaches
the k-th highest lower bound; all others can't be among the first k. Only then
are the final scores of those few computed.

Blocks of queries meet blocks of vectors in tasks of bounded size, and the
best of each block are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.vectors import finite_rows, is_finite, scaled_integers

SCALE = 1024
LIMIT = 1 << 27  # inner products of up to 512 components still fit into a long
BLOCK_ROWS = 65_536
BLOCK_QUERIES = 65_536
LIST_ENTRIES = 1 << 20  # read at once
DEPTHS = (0.1, 0.3, 0.6, 0.9)  # shares of the lists after which bounds are compared


class SortedLists:
    """A block of integer vectors, one a row, with a sorted list for each dimension."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        # In order of keys, so that of equal scores the first is the one wanted.
        order = np.argsort(keys, kind="stable")
        self.keys, self.vectors = keys[order], vectors[order]
        self.rows = self.vectors.argsort(axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.rows, axis=1).astype(np.float64)
        self._searches, self._usual = 0, 0  # where in DEPTHS the last search could stop

    def highest(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the ``k`` highest inner products, ties by smaller key; vectors with the key ``own`` are left out."""
        survivors = self._candidates(query, k, own)
        scores = self.vectors[survivors] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        return self.keys[survivors[best]], scores[best]

    def _candidates(self, query: np.ndarray, k: int, own: int) -> np.ndarray:
        """Positions of all vectors that may be among the first ``k``, in order."""
        count = len(self.keys)
        mine = slice(*np.searchsorted(self.keys, [own, own + 1]))
        everyone = np.delete(np.arange(count), mine)
        few = max(4 * k, count // 16)
        if len(everyone) <= few:
            return everyone
        weights = query.astype(np.float64)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        worst = np.minimum(weights * self.values[:, 0], weights * self.values[:, -1])
        slack = 1 + 2.0**-48 * float((np.abs(weights) * np.abs(self.values).max(axis=1)).sum())  # for sums beyond 2**53
        # Comparing bounds costs as much as reading, so begin where the last search stopped, at times a step before.
        self._searches += 1
        for at in range(max(0, self._usual - (self._searches % 16 == 0)), len(DEPTHS)):
            read, self._usual = int(count * DEPTHS[at]), at
            # Lists of positive weights are read from their end, the others from their beginning.
            frontier = np.zeros(len(query))
            frontier[up], frontier[down] = self.values[up, count - read], self.values[down, read - 1]
            upper = np.full(count, weights @ frontier)
            for lists, part in ((up, slice(count - read, count)), (down, slice(0, read))):
                for some in np.array_split(lists, 1 + len(lists) * read // LIST_ENTRIES):
                    above = (self.values[some, part] - frontier[some, None]) * weights[some, None]
                    upper += np.bincount(self.rows[some, part].ravel(), above.ravel(), minlength=count)
            upper[mine] = -np.inf
            # Lower bounds are needed only of the most promising; a component is known where its list was read past it.
            top = np.argpartition(-upper, few)[:few]
            parts = self.vectors[top] * weights
            lower = np.where(parts >= weights * frontier, parts, worst).sum(axis=1)
            threshold = np.partition(lower, len(lower) - k)[len(lower) - k]
            left = np.flatnonzero(upper >= threshold - slack)
            if len(left) <= few:
                return left
        return everyone


def highest_inner_products(table: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """For every query row the ``k`` other rows with the highest integer inner products.

    Components count as ``floor(1024 * component)``. Returns ``query_id``,
    ``rank`` from 1, the found row's ``vec_id`` and ``score``; ties go to the
    smaller key. Vectors that are null, empty or not finite take no part, and
    vectors are only compared with those of their own length. A query never
    finds rows with its own key. Repeated rows are found as often as they
    occur; as queries, rows of one key count once, with the smallest vector.
    Rows without a key are neither searched for nor found.
    """
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id is not null")
    queries = table.where(is_query).select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id is not null").where(is_finite("v"))
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(tasks, math.ceil(rows.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    # Every block of rows meets every block of queries once; the rows come first.
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own_block = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    dealt = (
        rows.select(everywhere(query_blocks).alias("q"), own_block(row_blocks).alias("r"), F.lit(False).alias("asks"), "id", "v")
        .union(queries.select(own_block(query_blocks).alias("q"), everywhere(row_blocks).alias("r"), F.lit(True).alias("asks"), "id", "v"))
        .select((F.col("r") * query_blocks + F.col("q")).alias("block"), "asks", "id", "v")
        .repartitionById(row_blocks * query_blocks, F.col("block"))
        .sortWithinPartitions("asks")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        lists: dict[int, SortedLists | None] = {}
        for batch in batches:
            asks = batch.column("asks")
            held.append(batch.filter(pc.invert(asks)))
            batch = batch.filter(asks)
            found: list[tuple[np.ndarray, ...]] = []
            for length in pc.list_value_length(batch.column("v")).unique().to_pylist():
                if length not in lists:
                    lists[length] = _index(held, length)
                if lists[length] is None:
                    continue
                at, values = finite_rows(batch.column("v"), length)
                asking = batch.column("id").to_numpy()[at]
                for own, query in zip(asking, scaled_integers(values, SCALE, LIMIT)):
                    keys, scores = lists[length].highest(query, k, own)
                    found.append((np.full(len(keys), own), keys, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    best = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _index(held: list[pa.RecordBatch], length: int) -> SortedLists | None:
    """Sorted lists over the held vectors of one length."""
    keys, vectors = [], []
    for batch in held:
        at, values = finite_rows(batch.column("v"), length)
        keys.append(batch.column("id").to_numpy()[at])
        vectors.append(scaled_integers(values, SCALE, LIMIT))
    return SortedLists(np.concatenate(keys), np.concatenate(vectors)) if sum(map(len, keys)) else None
