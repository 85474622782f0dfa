"""Documents packed into sequences of fixed length by a grouping genetic algorithm.

Only document lengths matter for packing, so an individual is a set of bins
and a bin a list of lengths. Crossover injects the well-filled bins of one
parent into the other, drops the bins whose documents are thereby used twice,
and puts the displaced documents back by best fit. Documents are dealt over
islands of bounded size that evolve in parallel; between epochs each island
sends its fullest bins to the next one. An island stops early only when it has
reached the fewest bins that its lengths allow.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.byte_bpe import PATTERN, read_ranks
from textsieve.llm.word_tokens import WordTokens
from textsieve.session import ensure_checkpoint_dir

SEPARATOR = 0
ISLAND_ITEMS = 20_000
EPOCHS, GENERATIONS, POPULATION = 3, 4, 4
MIGRANTS = 200

Bin = tuple[int, ...]


def best_fit(lengths: list[int], bins: list[Bin], capacity: int) -> list[Bin]:
    """Put each length, in the order given, into the bin where it leaves the least room, or into a new one."""
    filled = [list(b) for b in bins]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    for i, b in enumerate(filled):
        room = capacity - sum(b)
        by_room.setdefault(room, []).append(i)
        rooms |= 1 << room
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            filled[i].append(length)
        else:
            i, room = len(filled), capacity
            filled.append([length])
        by_room.setdefault(room - length, []).append(i)
        rooms |= 1 << (room - length)
    return [tuple(b) for b in filled]


def crossover(injected: list[Bin], other: list[Bin], items: Counter, capacity: int) -> list[Bin]:
    """A child with the injected bins as far as the items allow, then the other parent's, then best fit."""
    left, child = Counter(items), []
    for b in [*injected, *other]:
        need = Counter(b)
        if all(left[length] >= n for length, n in need.items()):
            left.subtract(need)
            child.append(b)
    return best_fit(sorted((+left).elements(), reverse=True), child, capacity)


def evolve(items: Counter, parents: list[list[Bin]], migrants: list[Bin], capacity: int, seed: int) -> list[Bin]:
    """The best packing of the items that some generations of crossover find."""
    chance = random.Random(seed)
    fewest = math.ceil(sum(length * n for length, n in items.items()) / capacity)
    fullness = lambda bins: (len(bins), -sum(sum(b) ** 2 for b in bins))
    lengths = sorted(items.elements(), reverse=True)
    people = parents + ([] if parents else [best_fit(lengths, [], capacity)])
    if migrants:
        people.append(crossover(migrants, people[0], items, capacity))
    for _ in range(GENERATIONS):
        people.sort(key=fullness)
        if len(people[0]) <= fewest:
            break
        while len(people) < POPULATION:
            people.append(best_fit(sorted(lengths, key=lambda n: -n * chance.uniform(0.7, 1)), [], capacity))
        first, second = people[0], people[chance.randrange(1, len(people))]
        for giver, taker in ((first, second), (second, first)):
            good = [b for b in giver if sum(b) == capacity]
            people.append(crossover(chance.sample(good, len(good) * 2 // 3), taker, items, capacity))
        people = sorted(people, key=fullness)[:POPULATION]
    return min(people, key=fullness)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; every row stays.

    Pieces of full length are sequences by themselves. Offsets in a sequence
    start at 0 without gaps.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    lines = pieces.select(
        F.struct(*carried).alias("row"), pieces[length].cast("int").alias("size"), F.monotonically_increasing_id().alias("line")
    ).checkpoint()
    full = lines.where(F.col("size") == capacity)
    islands = max(1, math.ceil(lines.where(F.col("size") < capacity).count() / ISLAND_ITEMS))
    parts = lines.where(F.col("size") < capacity).withColumn("island", F.pmod(F.xxhash64("line"), F.lit(islands)).cast("int"))

    rows = "island int, kind string, bins array<array<int>>"
    items = parts.groupBy("island", "size").agg(F.count("*").cast("int").alias("n")).groupBy("island").agg(
        F.lit("items").alias("kind"), F.collect_list(F.array("size", "n")).alias("bins")
    )
    items = items.checkpoint()

    def epoch(state: pd.DataFrame) -> pd.DataFrame:
        of = {kind: [[tuple(map(int, b)) for b in bins] for bins in g["bins"]] for kind, g in state.groupby("kind")}
        best = evolve(Counter(dict(of["items"][0])), of.get("packing", []), sum(of.get("migrants", []), []), capacity, int(state["island"].iloc[0]))
        elite = sorted(best, key=lambda b: (-sum(b), len(b)))[:MIGRANTS]
        island = int(state["island"].iloc[0])
        return pd.DataFrame(
            {"island": [island, (island + 1) % islands], "kind": ["packing", "migrants"], "bins": [best, elite]}
        )

    state = items
    for _ in range(EPOCHS if islands > 1 else 1):
        evolved = state.groupBy("island").applyInPandas(epoch, rows).checkpoint()
        state = items.union(evolved)

    # Slots of equal length on an island are interchangeable: the n-th goes to the n-th piece of that length.
    bins = evolved.where("kind = 'packing'").select("island", F.posexplode("bins").alias("bin", "sizes"))
    slots = bins.select("island", "bin", "sizes", F.posexplode("sizes").alias("at", "size")).select(
        "island",
        "size",
        (F.col("island").cast("bigint") * 2**32 + F.col("bin")).alias("sequence_id"),
        F.aggregate(F.slice("sizes", F.lit(1), F.col("at")), F.lit(0).cast("bigint"), lambda total, n: total + n).alias("offset"),
    )
    same = Window.partitionBy("island", "size")
    slots = slots.withColumn("nth", F.row_number().over(same.orderBy("sequence_id", "offset")))
    placed = parts.withColumn("nth", F.row_number().over(same.orderBy("line"))).join(slots, ["island", "size", "nth"])
    alone = full.select("row", (-1 - F.col("line")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    both = placed.select("row", "sequence_id", "offset").union(alone)
    return both.select(*[F.col("row")[c].alias(c) for c in carried], "sequence_id", "offset")


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens and a separator, cut if too long.

    ``ranks`` is the content of a byte-level BPE rank file. Of a document longer than
    ``capacity`` all pieces but the first are full. A null text gives the
    separator alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: rank for rank, token in read_ranks(shared.value).items()}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        words = WordTokens(lambda texts: map(encoding.encode_ordinary, texts))
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for at, ids in enumerate(words.text_ids(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stop - capacity if piece else 0
                    rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            if rows:
                at, *columns = zip(*rows)
                columns = [pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *columns], names=names)

    texts = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048) -> DataFrame:
    """All documents as token pieces with their place in sequences of at most ``capacity`` tokens."""
    return pack(token_pieces(docs, ranks, capacity), capacity)
