"""Coordinated spam: messages of one week that share unusual words.

An unusual word is one that no text of the corpus contains, such as the name
of a made-up shop or a tracking code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import clean_text, message_text
from textsieve.functions.time import utc_week_start
from textsieve.operators.features import tokenize
from textsieve.operators.graph import connected_components
from textsieve.plans import corpus as corpus_jobs
from textsieve.plans import feedback as feedback_jobs
from textsieve.session import ensure_checkpoint_dir
from textsieve.sources.loading import read_table


def known_spam(spark: SparkSession, root: str) -> DataFrame:
    """``(item, seen_at, text)`` of every message whose reports say spam and of every forwarded one."""
    reported = feedback_jobs.current_labels(spark, root).where("label = 1").select(
        F.concat(F.lit("message "), "message_id").alias("item"), F.col("received_at").alias("seen_at"), "text"
    )
    forwarded = read_table(spark, root, "forwarded_spam").select(
        F.concat(F.lit("forward "), "forward_id").alias("item"),
        F.col("forwarded_at").alias("seen_at"),
        message_text("subject", "body").alias("text"),
    )
    once = forwarded.groupBy("item").agg(F.min(F.struct("seen_at", "text")).alias("_f")).select("item", "_f.*")
    return reported.unionByName(once)


def weekly_spam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Groups of one week's known spam connected by unusual words, with those words and their time span.

    A word held by many messages links each of them to the first one only, so the
    number of links grows with the words, not with pairs of messages.
    """
    ensure_checkpoint_dir(spark)
    items = known_spam(spark, root).withColumn("text", clean_text(F.col("text"))).withColumn("week_start", utc_week_start("seen_at"))
    words = tokenize(items).select("item", "week_start", "seen_at", F.explode(F.array_distinct("filtered_tokens")).alias("token"))
    usual = tokenize(corpus_jobs.corpus(spark, root)).select(F.explode("filtered_tokens").alias("token")).distinct()
    unusual = words.join(usual, "token", "left_anti").checkpoint()

    shared = (
        unusual.groupBy("week_start", "token")
        .agg(F.min("item").alias("first_item"), F.count(F.lit(1)).alias("holders"))
        .where("holders > 1")
    )
    links = unusual.join(shared, ["week_start", "token"]).select(F.col("item").alias("a"), F.col("first_item").alias("b"))
    members = connected_components(links).withColumnRenamed("node", "item")

    times = unusual.groupBy("item").agg(F.min("week_start").alias("week_start"), F.min("seen_at").alias("seen_at"))
    sizes = members.join(times, "item").groupBy("component").agg(
        F.min("week_start").alias("week_start"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    tokens = (
        shared.join(members, F.col("first_item") == F.col("item"))
        .groupBy("component")
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    )
    return sizes.join(tokens, "component").select(
        "week_start", F.col("tokens")[0].alias("campaign"), "tokens", "messages", "first_seen", "last_seen"
    )
