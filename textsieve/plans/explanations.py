"""What the model's decisions rest on, and what kinds of spam its training data covers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.operators.deliveries import FIRST_DELIVERY_COLUMNS, with_message_text
from textsieve.operators.features import token_buckets, tokenize
from textsieve.operators.model import idf_stage, naive_bayes_stage, score
from textsieve.plans import corpus as corpus_jobs
from textsieve.plans.training import standard_model
from textsieve.sources.loading import read_table

MESSAGES_PER_TASK = 10_000

# Words that speak for each kind of attack. A text belongs to the kind with most of its words in it.
THREAT_WORDS = {
    "account_phishing": "account verify password login suspended confirm security update unauthorized expire",
    "advance_fee": "million inheritance beneficiary deceased fund transfer confidential barrister widow diplomat",
    "adult_content": "sex sexy adult singles xxx naked dating hot girls",
    "banking_fraud": "bank card credit debit iban atm visa mastercard statement",
    "cryptocurrency": "bitcoin crypto wallet ethereum coin token blockchain mining",
    "delivery_scam": "parcel package delivery courier shipment customs tracking postage",
    "fake_invoice": "invoice payment overdue remittance receipt billing purchase order attached",
    "fake_job": "job hiring salary employment vacancy resume earn home weekly",
    "gambling": "casino poker bet betting jackpot slots roulette bonus",
    "investment": "stock invest investment profit shares returns trading portfolio market",
    "loans": "loan mortgage refinance debt lender approved rates interest",
    "malware": "download attachment install exe zip virus infected software click",
    "medicine": "pills viagra cialis pharmacy meds prescription weight diet drug",
    "premium_rate": "ringtone txt text sms mobile call landline min subscription",
    "prize_lottery": "prize winner won lottery claim award congratulations voucher gift free",
}


def explain_predictions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k words that moved each inbound message's prediction most; positive contributions speak for spam."""
    model = standard_model(spark, root)
    idf, spam_or_ham = idf_stage(model).idf.toArray(), naive_bayes_stage(model).theta.toArray()
    weights = spark.createDataFrame(
        list(enumerate((idf * (spam_or_ham[1] - spam_or_ham[0])).tolist())), "bucket int, weight double"
    )
    rows = with_message_text(read_table(spark, root, "inbound_messages").select(*FIRST_DELIVERY_COLUMNS))
    kept = ["received_at", "sender", "subject", "margin", "prediction", "filtered_tokens"]
    scored = score(model, rows, keep=["message_id", "received_at", "sender", "subject", "filtered_tokens"])
    # Words are ranked where a message is, so the number of tasks follows that of messages.
    scored = scored.repartition(math.ceil(rows.count() / MESSAGES_PER_TASK) or 1, "message_id")
    first = scored.groupBy("message_id").agg(F.min(F.struct(*kept)).alias("first"))
    tokens = first.select("message_id", "first.prediction", F.explode("first.filtered_tokens").alias("token"))
    counted = token_buckets(tokens.groupBy("message_id", "prediction", "token").agg(F.count("*").alias("n")))
    # One weight for each of the model's buckets, however large the traffic is.
    words = counted.join(F.broadcast(weights), "bucket").withColumn("contribution", F.col("n") * F.col("weight"))
    order = Window.partitionBy("message_id").orderBy(F.round(F.abs("contribution"), 9).desc(), "token")
    ranked = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("message_id", "rank", "token", "contribution", "prediction")


def spam_threat_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Spam texts of the corpus per kind of attack, with their share; ``other`` has none of the listed words."""
    spam = tokenize(corpus_jobs.corpus(spark, root).where("label = 1"))
    hits = [
        F.struct(F.size(F.array_intersect("tokens", F.array(*map(F.lit, words.split())))).alias("n"), F.lit(kind).alias("kind"))
        for kind, words in THREAT_WORDS.items()
    ]
    best = F.array_max(F.array(*hits))
    counts = spam.select(F.when(best["n"] > 0, best["kind"]).otherwise("other").alias("category")).groupBy("category").agg(
        F.count("*").alias("texts")
    )
    # At most one row for each kind is left, so the window is small.
    return counts.withColumn("share", F.col("texts") / F.sum("texts").over(Window.partitionBy()))
