"""Physical plan shape: shuffles, pruning and no Python evaluation on the hot paths."""

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.operators.model import fit_model, score
from textsieve.plans import corpus, inbound


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan_text(df)))


def test_corpus_is_one_shuffle_over_pruned_scans(spark):
    df = corpus.corpus(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert exchanges(df) == 1
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "ReadSchema: struct<body:string,label:string>" in text


def test_scoring_is_narrow(spark):
    model = fit_model(spark.createDataFrame([("free prize claim now", 1), ("meeting notes for today", 0)], "text string, label int"))
    df = score(model, spark.read.parquet(f"{data_dir('sf0.01')}/inbound_messages.parquet").select(F.col("body").alias("text")))
    text = plan_text(df)
    assert exchanges(df) == 0
    assert "EvalPython" not in text


def test_first_deliveries_prune_columns(spark):
    df = inbound.normalize_text(spark, data_dir("sf0.01"))
    assert "struct<message_id:bigint,body:string>" in plan_text(df)
