"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from textsieve.operators import corpus as ops
from textsieve.operators.split import hash_split
from textsieve.plans import corpus


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_corpus_and_split_ignore_partitioning(spark):
    rows = corpus.raw_rows(spark, data_dir("sf0.01"))
    base = spark_rows(hash_split(ops.clean_corpus(rows)))
    for n in (1, 5, 13):
        assert spark_rows(hash_split(ops.clean_corpus(_shuffled(rows, n)))) == base
