"""Trending words equal exact counts over all items, read in two parts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.functions import clean_text
from textsieve.functions.time import utc_date
from textsieve.operators.features import tokenize
from textsieve.streaming import trends


def test_trends_equal_exact_counts(spark, tmp_path):
    items = spark.read.parquet(f"{data_dir('sf0.1')}/forwarded_spam.parquet").checkpoint()
    path = f"{tmp_path}/forwarded_spam.parquet"
    items.where("forward_id % 3 > 0").write.parquet(path)
    trends.stream_trending_terms(spark, str(tmp_path))
    items.where("forward_id % 3 = 0 or forward_id % 50 = 1").write.mode("append").parquet(path)
    found = {(r["day"], r["word"]): (r["items"], r["earlier_items"]) for r in trends.stream_trending_terms(spark, str(tmp_path)).collect()}

    texts = items.dropDuplicates(["forward_id"]).select(utc_date("forwarded_at").alias("day"), clean_text(F.concat_ws(" ", "subject", "body")).alias("text"))
    by_day = {}
    for row in tokenize(texts).select("day", "filtered_tokens").collect():
        by_day.setdefault(row["day"], []).append(set(row["filtered_tokens"]))
    expected = {}
    for day in by_day:
        part = lambda first, last: [words for age in range(first, last) for words in by_day.get(day - dt.timedelta(days=age), [])]
        recent, earlier = part(0, 7), part(7, 35)
        for word in set().union(*recent) if earlier else ():
            now, before = sum(word in words for words in recent), sum(word in words for words in earlier)
            if now >= 3 and now >= 0.02 * len(recent) and now * len(earlier) >= 4 * before * len(recent):
                expected[day, word] = (now, before)
    assert found == expected and len(found) > 10
