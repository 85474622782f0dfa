"""Catalog publishing, versioned upserts and rerun idempotency."""

import datetime as dt
from textsieve.plans import corpus
from textsieve.sources.catalog import VersionedTable, publish_table


def test_publish_replaces_files(spark, tmp_path):
    loc = str(tmp_path / "t")
    df = spark.createDataFrame([("a", 1), ("b", 0)], "text string, label int")
    publish_table(spark, df, "testdb", "t", loc)
    publish_table(spark, df, "testdb", "t", loc)
    assert spark.table("testdb.t").count() == 2


def test_versioned_upsert_replaces_keys_and_ignores_unfinished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), ["k"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    # A folder without Spark's success marker is a crashed write and is not current.
    (tmp_path / "v" / "v=00000099").mkdir()
    assert table.current_version() == 2
