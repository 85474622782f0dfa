"""Source loading, column maps, cleaning into the corpus and its reports, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from textsieve.operators import corpus as ops
from textsieve.sources.loading import load_sources, map_source_columns, sample_source
from textsieve.sources.specs import SourceSpec


def rows(spark, data):
    return spark.createDataFrame(data, "source string, text string, label string")


def test_clashing_column_is_dropped_before_rename(spark):
    df = spark.createDataFrame([("ham", "hello there", "0")], "label string, text string, label_num string")
    mapped = map_source_columns(df, {"text": "text", "label_num": "label"})
    assert mapped.columns == ["text", "label"]
    assert mapped.collect()[0]["label"] == "0"


def test_absent_keys_are_ignored_and_names_match_exactly(spark):
    df = spark.createDataFrame([("x", "y")], "Body string, label string")
    mapped = map_source_columns(df, {"body": "text", "label": "label"})
    assert "text" not in mapped.columns and "Body" in mapped.columns


def test_duplicates_keep_spam_label(spark):
    df = rows(spark, [("a", "Free voucher inside!", "spam"), ("b", "free  voucher inside", "ham")])
    corpus = ops.clean_corpus(df).collect()
    assert [(r["text"], r["label"]) for r in corpus] == [("free voucher inside", 1)]


def test_short_and_null_texts_are_dropped(spark):
    df = rows(spark, [("a", "abcde fghi", "1"), ("a", "abcde fghij", "1"), ("a", None, "1"), ("a", "abcde fghi\n", "0")])
    assert sorted(r["text"] for r in ops.clean_corpus(df).collect()) == ["abcde fghij"]


def test_value_map_rule_drops_unknown_labels(spark):
    df = rows(spark, [("sms_messages", "hello there friend", " SPAM "), ("sms_messages", "see you at noon ok", "maybe")])
    kept = ops.clean_rows(df, label_rule="value_map").collect()
    assert [(r["text"], r["label"]) for r in kept] == [("hello there friend", 1)]


def test_reports_on_made_up_rows(spark):
    df = rows(
        spark,
        [
            ("s1", "Win a prize now!!", "spam"),
            ("s1", "win a prize now", "ham"),
            ("s2", "WIN A PRIZE NOW", "spam"),
            ("s2", "meeting at noon today", "ham"),
            ("s2", "short", "ham"),
            ("s2", None, None),
        ],
    )
    cleaned = ops.clean_rows(df)
    conflicts = ops.label_conflicts(cleaned).collect()
    assert [(r["text"], r["spam_rows"], r["ham_rows"], r["sources"]) for r in conflicts] == [
        ("win a prize now", 2, 1, ["s1", "s2"])
    ]
    overlap = {(r["source_a"], r["source_b"]): tuple(r)[2:] for r in ops.cross_source_overlap(cleaned, ["s1", "s2", "s3"]).collect()}
    assert overlap == {("s1", "s2"): (1, 1, 2), ("s1", "s3"): (0, 1, 0), ("s2", "s3"): (0, 2, 0)}
    counts = ops.cleaning_counts(df).first()
    assert tuple(counts) == (6, 2, 4)
    sources = spark.createDataFrame([("s1",), ("s2",), ("empty",)], "source string")
    quality = {r["source"]: tuple(r)[1:] for r in ops.validate_sources(df, sources, [SourceSpec("s1", (), known_labels=("ham", "spam")), SourceSpec("s2", (), known_labels=("ham", "spam"))]).collect()}
    # rows, null_text, short_text, duplicate_rows, unknown_label, conflicting_texts
    assert quality == {"s1": (2, 0, 0, 1, 0, 1), "s2": (4, 1, 1, 0, 1, 0), "empty": (0, 0, 0, 0, 0, 0)}


def test_load_sources_reports_skips_and_failures(spark, tmp_path):
    good = tmp_path / "good.parquet"
    spark.createDataFrame([("hello world again", "spam")], "body string, flag string").write.parquet(str(good))
    nolabel = tmp_path / "nolabel.parquet"
    spark.createDataFrame([("x",)], "message string").write.parquet(str(nolabel))
    specs = (
        SourceSpec("good", (("body", "text"), ("flag", "label"))),
        SourceSpec("nolabel", (("message", "text"),)),
        SourceSpec("missing", (("a", "text"),)),
    )
    result = load_sources(spark, str(tmp_path), specs)
    status = {r["source"]: (r["status"], r["rows"]) for r in result.status.collect()}
    assert status == {"good": ("loaded", 1), "nolabel": ("skipped", 0), "missing": ("failed", 0)}
    with pytest.raises(RuntimeError):
        load_sources(spark, str(tmp_path), specs[1:])


def test_constant_label_makes_unlabelled_source_load(spark, tmp_path):
    spark.createDataFrame([("a/b/1.", "Subject: hello there everyone")], "file string, message string").write.parquet(
        str(tmp_path / "archive.parquet")
    )
    spec = SourceSpec("archive", (("message", "text"),)).with_constant_label("0")
    result = load_sources(spark, str(tmp_path), (spec,))
    assert [tuple(r) for r in result.rows.collect()] == [("archive", "Subject: hello there everyone", "0")]


def test_sampling_caps_and_samples_reproducibly(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("v"))
    assert sample_source(df, None, None).count() == 1000
    assert sample_source(df, 0, 50).count() == 1000
    capped = sample_source(df, 100, None)
    assert capped.count() == 100 and capped.distinct().count() == 100
    assert sorted(r[0] for r in capped.collect()) == sorted(r[0] for r in sample_source(df, 100, 200).collect())
    sampled = sample_source(df, 100, 50).collect()
    assert abs(len(sampled) - 50) <= 5 * (100 * 0.25) ** 0.5 + 1
    assert sampled == sample_source(df, 100, 50).collect()
    big = sample_source(df, 2000, 500).count()
    assert abs(big - 250) <= 5 * (1000 * 0.25 * 0.75) ** 0.5 + 1


def test_capped_sample_is_a_sub_bag_with_repeated_rows(spark):
    from collections import Counter

    # Made-up archive rows with many exact repeats.
    data = [(f"box{i % 3}/inbox/{i % 7}.", f"message {i % 5}") for i in range(200)]
    df = spark.createDataFrame(data, "file string, message string")
    source = Counter(data)
    for limit in (1, 13, 50, 199, 500):
        got = Counter(tuple(r) for r in sample_source(df, limit, None).collect())
        assert sum(got.values()) == min(limit, len(data))
        assert all(got[row] <= source[row] for row in got)
        sampled = Counter(tuple(r) for r in sample_source(df, limit, max(1, limit // 2)).collect())
        assert all(sampled[row] <= got[row] for row in sampled)


def test_samples_do_not_depend_on_partitioning(spark):
    from textsieve.sources.loading import sample_source

    df = spark.range(1000).selectExpr("cast(id % 400 as string) as text", "if(id % 7 = 0, null, 'ham') as label")
    samples = [
        sorted(map(str, sample_source(df.repartition(n), 600, 300).collect())) for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert 220 < len(samples[0]) < 380
