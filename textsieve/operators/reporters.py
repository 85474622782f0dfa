"""How reliable voters are, estimated together with the likely truth of what they voted on.

Expectation maximisation: from each item's probability of being spam follows how
often each voter is right, and from that, in turn, each item's probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from textsieve.session import ensure_checkpoint_dir

CHANGE = 1e-9  # of any item's probability, at which the rounds end
FEW_VOTERS = 100_000
BROADCAST_VOTERS = 1_000_000


def voter_trust(votes: DataFrame, everyone: str) -> tuple[DataFrame, DataFrame]:
    """``(voter, votes, spam_recall, ham_recall)`` and ``(item, q)``, q being the item's probability of being spam.

    ``votes``: one row for each ``item`` and ``voter`` with ``spam`` (whether the
    vote says so) and ``truth`` (1, 0 or null), which is kept where it is known.
    The voter ``everyone`` has voted on every item. Recalls start from four right
    votes of five, so that few votes prove little.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    voters = votes.select("voter").distinct().where("voter is not null")
    if voters.count() <= FEW_VOTERS:
        return _trust_in_few(votes, sorted(row["voter"] for row in voters.collect()), everyone)
    return _trust_in_many(votes, everyone)


def _trust_in_few(votes: DataFrame, voters: list[str], everyone: str) -> tuple[DataFrame, DataFrame]:
    """``voter_trust`` with what each voter's votes say sent to all tasks, so that a round is one short stage.

    Items stay where they are; two sums for each voter come back. A vote is twice
    its voter's number, plus one if it says spam.
    """
    spark = votes.sparkSession
    numbers = F.broadcast(spark.createDataFrame([(name, i) for i, name in enumerate(voters)], "voter string, number int"))
    vote = F.col("number") * 2 + F.col("spam").cast("int")
    items = votes.join(numbers, "voter").groupBy("item").agg(F.max("truth").cast("double").alias("truth"), F.collect_list(vote).alias("votes"))

    def pack(rows: Iterator[Row]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
        """A partition's items, their truth, how many votes each has, and all the votes."""
        if rows := list(rows):
            truth = np.array([row["truth"] for row in rows], np.float64)
            yield [row["item"] for row in rows], truth, np.array([len(row["votes"]) for row in rows]), np.concatenate([row["votes"] for row in rows])

    packed = items.rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)

    def chances(part: tuple, says: tuple[float, np.ndarray] | None) -> np.ndarray:
        """Each item's probability of being spam if its votes add ``says`` to the log odds, at first its share of spam votes."""
        _, truth, sizes, given = part
        starts = np.cumsum(sizes) - sizes
        if says is None:
            q = np.add.reduceat(given % 2, starts) / sizes
        else:
            q = 1 / (1 + np.exp(-(np.add.reduceat(says[1][given], starts) + says[0])))
        return np.where(np.isnan(truth), q, truth)

    def add_up(now: tuple[float, np.ndarray] | None, before: tuple[float, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, float]:
        """How often each vote was given, the sum of its items' chances, and the largest change of a chance."""

        def add(part: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
            _, _, sizes, given = part
            q = chances(part, now)
            times = np.bincount(given)
            found = np.flatnonzero(times)
            return found, times[found], np.bincount(given, np.repeat(q, sizes))[found], np.abs(q - chances(part, before)).max()

        times, spam, change = np.zeros(2 * len(voters)), np.zeros(2 * len(voters)), 0.0
        for found, some_times, some_spam, most in packed.map(add).collect():
            times[found] += some_times
            spam[found] += some_spam
            change = max(change, most)
        return times.reshape(-1, 2), spam.reshape(-1, 2), change

    now = before = None
    while True:
        times, spam, change = add_up(now, before)
        given, likely = times.sum(axis=1), spam.sum(axis=1)
        spam_recall = (spam[:, 1] + 4) / (likely + 5)
        ham_recall = (times[:, 0] - spam[:, 0] + 4) / (given - likely + 5)
        if everyone not in voters or (now is not None and change <= CHANGE):
            break
        model = voters.index(everyone)
        share = (likely[model] + 1) / (given[model] + 2)
        says = np.log(np.stack([(1 - spam_recall) / ham_recall, spam_recall / (1 - ham_recall)], axis=1)).ravel()
        now, before = (math.log(share / (1 - share)), says), now

    judged = packed.flatMap(lambda part: zip(part[0], chances(part, now).tolist()))
    judged = spark.createDataFrame(judged, f"item {votes.schema['item'].dataType.simpleString()}, q double").checkpoint()
    packed.unpersist()
    rows = [*zip(voters, given.astype(int).tolist(), spam_recall.tolist(), ham_recall.tolist())]
    return spark.createDataFrame(rows, "voter string, votes bigint, spam_recall double, ham_recall double"), judged


def _trust_in_many(votes: DataFrame, everyone: str) -> tuple[DataFrame, DataFrame]:
    """``voter_trust`` with a join of votes and voters in each round."""
    item = Window.partitionBy("item")
    # Items stay where they are in every round; only sums by voter are shuffled.
    votes = votes.repartition("item").withColumn("start", F.avg(F.col("spam").cast("double")).over(item)).persist()
    known = F.col("truth").cast("double")
    judged = votes.select("*", F.coalesce(known, "start").alias("q"), *[F.lit(None).cast("double").alias(c) for c in ("before", "says_spam", "says_ham")])
    prior, few = None, votes.select("voter").distinct().count() <= BROADCAST_VOTERS
    while True:
        sums = judged.groupBy("voter").agg(
            F.count("*").alias("votes"),
            F.sum("q").alias("spam"),
            F.sum(F.when(F.col("spam"), F.col("q")).otherwise(0.0)).alias("spam_hits"),
            F.sum(F.when(F.col("spam"), 0.0).otherwise(1 - F.col("q"))).alias("ham_hits"),
            F.max(F.abs(F.col("q") - F.col("before"))).alias("change"),
            F.first("says_spam").alias("said_spam"),
            F.first("says_ham").alias("said_ham"),
        )
        recalls = {"spam_recall": (F.col("spam_hits") + 4) / (F.col("spam") + 5), "ham_recall": (F.col("ham_hits") + 4) / (F.col("votes") - F.col("spam") + 5)}
        found = sums.withColumns(recalls).checkpoint()
        total = found.where(F.col("voter") == everyone).first()
        if total is None or (total["change"] is not None and total["change"] <= CHANGE):
            break
        share = (total["spam"] + 1) / (total["votes"] + 2)
        before, prior = prior, math.log(share / (1 - share))
        # What a vote adds to the log odds of spam, now and in the round before.
        trust = found.select(
            "voter",
            F.log(F.col("spam_recall") / (1 - F.col("ham_recall"))).alias("says_spam"),
            F.log((1 - F.col("spam_recall")) / F.col("ham_recall")).alias("says_ham"),
            "said_spam",
            "said_ham",
        )
        chance = lambda yes, no, start: 1 / (1 + F.exp(-(F.sum(F.when(F.col("spam"), F.col(yes)).otherwise(F.col(no))).over(item) + start)))
        earlier = F.col("start") if before is None else chance("said_spam", "said_ham", before)
        judged = votes.join(F.broadcast(trust) if few else trust, "voter").select(
            *votes.columns, F.coalesce(known, chance("says_spam", "says_ham", prior)).alias("q"), F.coalesce(known, earlier).alias("before"), "says_spam", "says_ham"
        )
    items = judged.where(F.col("voter") == everyone).select("item", "q").checkpoint()
    votes.unpersist()
    return found.select("voter", "votes", "spam_recall", "ham_recall"), items
