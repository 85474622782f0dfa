"""Near-duplicate documents by one-permutation MinHash with exact confirmation.

A document is the set of its distinct five-word shingles, ASCII letters in
lower case. Documents are linked when their sets are similar enough, and a
group is everything that links connect.

1. One pass hashes each set into bins, keeps the smallest hash of each bin and
   fills empty bins from full ones chosen at random but alike for all sets
   (optimal densification). Bands of these values give a document's buckets.
2. Documents with the same set form one class, of which one node goes on.
3. In each bucket, all nodes are compared with one hub only, so a bucket of n
   nodes gives n - 1 candidate pairs. Candidates are confirmed on full sets.
4. What the hub can't decide is followed up: where a bucket's other nodes still
   lie in different components, they are compared with each other in blocks of
   bounded size. These give links only, never a row for each pair, so no pair
   that shares a bucket and could still join two components stays untested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.graph import connected_components
from textsieve.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
# At a similarity of 0.8 a pair shares no bucket with a chance of (1 - 0.8^5)^36, below one in a million.
BANDS, BAND_ROWS = 36, 5
BINS = BANDS * BAND_ROWS
CACHED_WORDS = 200_000
MAX_BROADCAST_IDS = 1_000_000
# Nodes of a bucket that a hub could not decide are compared part by part, each of about so many nodes and shingles.
PART_NODES, PART_SHINGLES = 700, 400_000

_random = np.random.default_rng(20240607)
_ODD = _random.integers(0, 2**63, size=(2, max(BINS, SHINGLE_WORDS)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BIN_STARTS = (np.arange(BINS, dtype=object) * 2**64 // BINS).astype(np.uint64)
_DONORS = np.argsort(_random.random((BINS, BINS)), axis=1).astype(np.int32)


class _WordHashes(dict):
    """64-bit hashes of words, computed once while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; of fewer words, their whole sequence; of none, nothing."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    by_word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total += by_word[i : len(words) - length + 1 + i] * _ODD[0, i]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin; an empty bin takes that of the first full bin in its own random order."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    full = at < np.append(at[1:], len(shingles))
    smallest = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        donors = np.flatnonzero(full)
        smallest[empty] = smallest[donors[_DONORS[np.ix_(empty, donors)].argmin(axis=1)]]
    return smallest


def _bands(shingles: np.ndarray) -> np.ndarray:
    if not len(shingles):
        return np.empty(0, np.int64)
    weighted = (signature(shingles) * _ODD[1, :BINS]).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return _mixed(weighted + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _shingle_sets(batch: pa.RecordBatch, hashes: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The texts' sets one by one, so that only one text is unpacked at a time."""
    return (shingle_set(text.as_py(), hashes) for text in batch.column("text"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        rows = [(len(s), _set_id(s), _bands(s)) for s in _shingle_sets(batch, hashes)]
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_id", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        for start in range(0, len(batch), 500):
            sets = list(_shingle_sets(batch.slice(start, 500), hashes))
            columns = [pa.array([_set_id(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles"])


def _similar(percent: int) -> Column:
    """Whether ``shingles_a`` and ``shingles_b`` share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("bigint")
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return 100 * shared >= percent * union


def _links_within(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar nodes of a block, at most one for each node."""
    sizes = block["shingles"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(block)), sizes)
    _, column, found = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True, return_counts=True)
    several = found[column] > 1
    rows, column = rows[several], column[several]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((len(block), len(block)), np.float32)
    width = max(1, 4_000_000 // len(block))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(block), width), np.float32)
        part[rows[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(block))
    while (smaller := np.where(linked, label, len(block)).min(axis=1)).tolist() != label.tolist():
        label = smaller
    nodes = block["node"].to_numpy()
    joined = label != np.arange(len(block))
    return pd.DataFrame({"a": nodes[joined], "b": nodes[label[joined]]})


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks the document that bears it. Texts without words are linked with
    nothing. Where ids repeat, each row is a document of its own; of equal ids
    that name a group, all rows with that id are kept. A null id names a group
    only if the group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    signed = (
        texts.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")
        .withColumn("line", F.monotonically_increasing_id())
        .checkpoint()
    )
    worded = signed.where("n_shingles > 0")

    # One node for each distinct set: its first line.
    classes = worded.groupBy("set_id").agg(F.min("line").alias("node"))
    members = signed.join(classes.withColumnRenamed("set_id", "class_set"), F.col("set_id") == F.col("class_set"), "left")
    members = members.select("doc_id", "n_shingles", "set_id", "line", "node", F.when(F.col("line") == F.col("node"), F.col("bands")).alias("bands"))
    members = members.checkpoint()
    nodes = members.where("line = node")

    places = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    places = places.join(shared, "bucket").checkpoint()

    # Full sets of the nodes that share a bucket, computed from their texts once.
    wanted = places.select("node").distinct().join(nodes.select("node", "doc_id", "set_id"), "node").checkpoint()
    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    few = wanted.count() <= MAX_BROADCAST_IDS
    found = texts.join(F.broadcast(ids) if few else ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = found.mapInArrow(_sets, "set_id binary, shingles array<bigint>")
    sets = wanted.join(sets, "set_id").select("node", "shingles").dropDuplicates(["node"]).checkpoint()

    # One hub a bucket: its smallest node.
    hubs = places.groupBy("bucket").agg(F.min("node").alias("hub"))
    stars = places.join(hubs, "bucket").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b"))
    links = stars.join(first, "a").join(second, "b").where(_similar(percent)).select("a", "b")
    reached = connected_components(links).checkpoint()

    # Buckets whose other nodes still lie in different components; of those with the same nodes, one.
    rest = places.join(hubs, "bucket").where("node <> hub").select("bucket", "node", "n_shingles")
    rest = rest.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    undecided = (
        rest.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
            F.count("*").alias("n"),
            F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_NODES)).cast("int").alias("parts"),
        )
        .where("low <> high")
        .groupBy("nodes", "n")
        .agg(F.min_by(F.struct("bucket", "parts"), "bucket").alias("one"))
        .select("one.*")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (
        rest.join(undecided, "bucket")
        .select("bucket", "node", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node")
    )
    more = (
        blocks.join(sets, "node")
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda block: _links_within(block, percent), "a bigint, b bigint")
    )
    known = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    labels = connected_components(known.union(more)).select(F.col("node").alias("of"), "component")

    grouped = members.select("doc_id", "n_shingles", "line", "node").join(labels, F.col("node") == F.col("of"), "left")
    grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "node", "line").alias("component")).checkpoint()
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("component", "named")
    return grouped.join(names, F.col("component") == F.col("named")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
