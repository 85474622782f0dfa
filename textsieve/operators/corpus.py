"""Cleaning the stacked source rows into the corpus, and reports about it.

``clean_rows`` cleans every mapped row, drops texts that are null or at most
``min_length`` characters after cleaning and turns the raw label into 0/1.
``dedup_corpus`` keeps one row per cleaned text with the maximum label, so spam
wins a conflict. Together they form ``clean_corpus``; the label is binarised
before the single shuffle on the text so the aggregation buffer stays fixed-width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions import binarize_label, clean_text, legacy_clean_text, map_label_value, strip_edges
from textsieve.sources.specs import DEFAULT_SOURCES, SourceSpec

MIN_LENGTH = 10


def value_map_label(sources: Sequence[SourceSpec] = DEFAULT_SOURCES, source_col: str = "source", label_col: str = "label") -> Column:
    """Per-source explicit value map; unknown values and sources give null."""
    expr = None
    for spec in sources:
        if not spec.label_values:
            continue
        cond = F.col(source_col) == F.lit(spec.name)
        value = map_label_value(F.col(label_col), spec.value_map)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return (expr if expr is not None else F.lit(None)).cast("int")


def clean_rows(
    rows: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    label_rule: str = "substring",
    sources: Sequence[SourceSpec] = DEFAULT_SOURCES,
    keep_edge_space: bool = False,
) -> DataFrame:
    """Clean ``(source, text, label)`` rows and keep texts longer than ``min_length``.

    ``label_rule='substring'`` applies the 'spam'/'1' substring rule (null gives 0);
    ``label_rule='value_map'`` maps values per source and drops rows whose value is
    unknown. ``keep_edge_space=True`` uses the legacy cleaning order.
    """
    cleaner = legacy_clean_text if keep_edge_space else clean_text
    if label_rule == "substring":
        label = binarize_label(F.col("label"))
    elif label_rule == "value_map":
        label = value_map_label(sources)
    else:
        raise ValueError(f"unknown label rule {label_rule!r}")
    extra = [c for c in rows.columns if c not in ("text", "label")]
    out = rows.select(*extra, cleaner(F.col("text")).alias("text"), label.alias("label"))
    return out.where(F.length("text") > min_length).where(F.col("label").isin(0, 1))


def dedup_corpus(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned text; the label is the maximum over its rows."""
    return cleaned.groupBy("text").agg(F.max("label").cast("int").alias("label"))


def clean_corpus(rows: DataFrame, **options) -> DataFrame:
    """Clean, filter, binarise and de-duplicate stacked source rows into ``(text, label)``."""
    return dedup_corpus(clean_rows(rows, **options))


def cleaning_counts(raw_rows: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Rows before cleaning, corpus rows after cleaning and de-duplication, and the difference.

    Computed in one aggregation over the raw rows: the corpus size is the number
    of distinct kept cleaned texts.
    """
    cleaned = clean_text(F.col("text"))
    kept = F.when(F.length(cleaned) > min_length, cleaned)
    agg = raw_rows.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(kept).alias("cleaned_rows"),
    )
    return agg.select(
        F.col("raw_rows").cast("bigint"),
        F.col("cleaned_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("cleaned_rows")).cast("bigint").alias("removed_rows"),
    )


def class_distribution(corpus: DataFrame) -> DataFrame:
    """Rows per label present in the corpus."""
    return corpus.groupBy("label").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("label").cast("int"), F.col("count").cast("bigint")
    )


def class_distribution_by_source(cleaned: DataFrame) -> DataFrame:
    """Per source and label: kept rows (repeats included) and distinct cleaned texts."""
    return cleaned.groupBy("source", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("text").cast("bigint").alias("distinct_texts"),
    )


def label_conflicts(cleaned: DataFrame) -> DataFrame:
    """Cleaned texts that some rows label spam and others ham, with their sources."""
    grouped = cleaned.groupBy("text").agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("spam_rows"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("ham_rows"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    return grouped.where((F.col("spam_rows") > 0) & (F.col("ham_rows") > 0))


def cross_source_overlap(cleaned: DataFrame, source_names: Sequence[str]) -> DataFrame:
    """Distinct cleaned texts shared by each pair of sources, pairs sharing nothing included.

    Each text gets a bit mask of the sources holding it; texts are counted per
    mask (at most 2^sources rows), and a pair's count sums the masks that hold
    both bits. No per-text pairs are formed.
    """
    names = sorted(set(source_names))
    if len(names) > 62:
        raise ValueError("at most 62 sources")
    spark = cleaned.sparkSession
    bit = F.lit(0).cast("bigint")
    for i, name in enumerate(names):
        bit = F.when(F.col("source") == name, F.lit(1 << i).cast("bigint")).otherwise(bit)
    per_text = cleaned.select("text", bit.alias("bit")).groupBy("text").agg(F.bit_or("bit").alias("mask"))
    per_mask = per_text.groupBy("mask").agg(F.count(F.lit(1)).alias("texts"))
    pairs = spark.createDataFrame(
        [(a, b, 1 << i, 1 << j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j],
        "source_a string, source_b string, bit_a bigint, bit_b bigint",
    )
    singles = spark.createDataFrame([(n, 1 << i) for i, n in enumerate(names)], "source string, bit bigint")
    per_source = (
        singles.join(per_mask, (F.col("mask").bitwiseAND(F.col("bit"))) != 0, "left")
        .groupBy("source")
        .agg(F.coalesce(F.sum("texts"), F.lit(0)).cast("bigint").alias("texts"))
    )
    shared = (
        pairs.join(
            per_mask,
            ((F.col("mask").bitwiseAND(F.col("bit_a"))) != 0) & ((F.col("mask").bitwiseAND(F.col("bit_b"))) != 0),
            "left",
        )
        .groupBy("source_a", "source_b")
        .agg(F.coalesce(F.sum("texts"), F.lit(0)).cast("bigint").alias("shared_texts"))
    )
    a = per_source.select(F.col("source").alias("source_a"), F.col("texts").alias("a_texts"))
    b = per_source.select(F.col("source").alias("source_b"), F.col("texts").alias("b_texts"))
    return shared.join(a, "source_a").join(b, "source_b").select(
        "source_a", "source_b", "shared_texts", "a_texts", "b_texts"
    )


def source_counts(status: DataFrame, raw_rows: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per configured source: raw rows, rows kept by the length filter, distinct kept texts."""
    cleaned = clean_text(F.col("text"))
    kept = F.when(F.length(cleaned) > min_length, cleaned)
    per_source = raw_rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(kept).alias("kept_rows"),
        F.count_distinct(kept).alias("distinct_texts"),
    )
    return status.select("source").join(per_source, "source", "left").select(
        "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "kept_rows", "distinct_texts")],
    )


def validate_sources(
    raw_rows: DataFrame, loaded: DataFrame, sources: Sequence[SourceSpec] = DEFAULT_SOURCES, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Data-quality counts per source of ``loaded``; an empty one has zeros.

    rows, null texts, short texts (cleaned, not null, at most ``min_length``),
    repeated kept texts, labels outside the source's two known values, and kept
    texts that carry both labels under the substring rule within the source.
    """
    known = None
    for spec in sources:
        if not spec.known_labels:
            continue
        cond = F.col("source") == spec.name
        value = F.lower(strip_edges(F.col("label"))).isin(*spec.known_labels)
        known = F.when(cond, value) if known is None else known.when(cond, value)
    known = F.coalesce(known if known is not None else F.lit(False), F.lit(False))
    cleaned = clean_text(F.col("text"))
    rows = raw_rows.select(
        "source",
        F.col("text").isNull().alias("null_text"),
        cleaned.alias("clean"),
        binarize_label(F.col("label")).alias("bin"),
        known.alias("known"),
    )
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_text").alias("null_text"),
        F.count_if(F.col("clean").isNotNull() & (F.length("clean") <= min_length)).alias("short_text"),
        F.count_if(F.length("clean") > min_length).alias("kept"),
        F.count_if(~F.col("known")).alias("unknown_label"),
    )
    per_text = (
        rows.where(F.length("clean") > min_length)
        .groupBy("source", "clean")
        .agg(F.max("bin").alias("hi"), F.min("bin").alias("lo"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("distinct_kept"), F.count_if(F.col("hi") != F.col("lo")).alias("conflicting_texts"))
    )
    joined = loaded.select("source").join(per_source, "source", "left").join(per_text, "source", "left")
    joined = joined.fillna(0)
    return joined.select(
        "source",
        F.col("rows").cast("bigint"),
        F.col("null_text").cast("bigint"),
        F.col("short_text").cast("bigint"),
        (F.col("kept") - F.coalesce(F.col("distinct_kept"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.col("unknown_label").cast("bigint"),
        F.coalesce(F.col("conflicting_texts"), F.lit(0)).cast("bigint").alias("conflicting_texts"),
    )


def label_value_report(raw_rows: DataFrame, label: Column) -> DataFrame:
    """One row per source and distinct raw label (null is one value) with its rows and mapped label."""
    return (
        raw_rows.groupBy("source", F.col("label").alias("raw_label"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select("source", "raw_label", "rows", label.alias("label"))
    )


def binarize_label_report(raw_rows: DataFrame) -> DataFrame:
    return label_value_report(raw_rows, binarize_label(F.col("raw_label")).cast("int"))


def map_label_values_report(raw_rows: DataFrame, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> DataFrame:
    return label_value_report(raw_rows, value_map_label(sources, label_col="raw_label"))
