"""Words that suddenly spread in forwarded spam, from one sketch of word counts a day.

A sketch keeps the counts of frequent words in bounded memory, and its counts add
up with those of others, so micro-batches only add a sketch for each of their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import clean_text
from textsieve.functions.time import utc_date
from textsieve.operators.features import tokenize
from textsieve.session import ensure_checkpoint_dir, path_exists
from textsieve.streaming.common import processing_trigger, read_table_stream, run_available, stream_dirs

# Words counted a day and micro-batch. A count may be off by about 3.5 in so many of the day's words: with up to
# 100 different words an item, by less than 0.2 % of the items. Days with fewer words are exact.
TRACKED_WORDS = 250_000
RECENT_DAYS, EARLIER_DAYS = 7, 28
LEAST_ITEMS, LEAST_SHARE, GROWTH = 3, 0.02, 4

TRENDS = "day date, word string, items bigint, earlier_items bigint"


def daily_sketches(items: DataFrame) -> DataFrame:
    """``(day, items, words)`` of ``items(day, text)``: how many there are, and a sketch of how many hold each word."""
    words = tokenize(items.select("day", clean_text(F.col("text")).alias("text"))).select(
        "day", F.explode_outer(F.array_distinct("filtered_tokens")).alias("word")
    )
    sketches = words.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("words"))
    return items.groupBy("day").agg(F.count("*").alias("items")).join(sketches, "day")


def trending_words(sketches: DataFrame) -> DataFrame:
    """Each day's words that are at least four times as common in the last seven days as in the 28 days before."""
    ensure_checkpoint_dir(sketches.sparkSession)
    days = sketches.groupBy("day").agg(F.sum("items").alias("items")).checkpoint()
    # The counts of a day's sketches add up, and their errors do, so together they keep to the same share of the items.
    counts = sketches.select("day", F.inline(F.expr(f"approx_top_k_estimate(words, {TRACKED_WORDS})")).alias("word", "held"))
    counts = counts.where("word is not null").groupBy("day", "word").agg(F.sum("held").alias("items")).checkpoint()

    # Each day counts for itself and the following ones: few rows, as sums by day and word are formed before they move.
    def within(rows: DataFrame, first: int, last: int, *keys: str) -> DataFrame:
        reached = F.explode(F.sequence(F.date_add("day", first), F.date_add("day", last))).alias("day")
        return rows.select(reached, *keys, "items").groupBy("day", *keys).agg(F.sum("items").alias("items"))

    recent = within(days, 0, RECENT_DAYS - 1).join(days.select("day"), "day").withColumnRenamed("items", "n")
    earlier = within(days, RECENT_DAYS, RECENT_DAYS + EARLIER_DAYS - 1).withColumnRenamed("items", "m")
    common = within(counts, 0, RECENT_DAYS - 1, "word").join(recent.join(earlier, "day"), "day")
    common = common.where((F.col("items") >= LEAST_ITEMS) & (F.col("items") >= LEAST_SHARE * F.col("n")))
    past = counts.select("word", F.col("day").alias("past"), F.col("items").alias("held"))
    age = F.date_diff("day", "past")
    held = F.when((age >= RECENT_DAYS) & (age < RECENT_DAYS + EARLIER_DAYS), F.col("held")).otherwise(0)
    found = common.join(past, "word").groupBy("day", "word", "items", "n", "m").agg(F.sum(held).alias("earlier_items"))
    grown = F.col("items") * F.col("m") >= GROWTH * F.col("earlier_items") * F.col("n")
    return found.where(grown).select("day", "word", "items", "earlier_items")


def stream_trending_terms(spark: SparkSession, root: str, every: str | None = None) -> DataFrame:
    """The words that suddenly spread in forwarded spam, by day, from the items forwarded so far.

    Repeated items count once, also after a restart, and items that arrive late
    count for their own day.
    """
    checkpoint, sink = stream_dirs(spark, root, "stream_trending_terms")
    items = read_table_stream(spark, root, "forwarded_spam").dropDuplicates(["forward_id"])
    items = items.select(utc_date("forwarded_at").alias("day"), F.concat_ws(" ", "subject", "body").alias("text"))

    def add_sketches(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("day is not null").persist()
        daily_sketches(dated).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        dated.unpersist()

    query = (
        items.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add_sketches)
        .queryName("stream_trending_terms")
        .trigger(**processing_trigger(every))
        .start()
    )
    run_available(query)
    return trending_words(spark.read.parquet(sink)) if path_exists(spark, sink) else spark.createDataFrame([], TRENDS)
