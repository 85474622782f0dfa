"""Corpus jobs: load the configured sources, clean them into the corpus and publish it.

The corpus is one row per cleaned text with a 0/1 label, where spam wins a
conflict. It is published as Parquet files with an external catalog table
``spam_ml_catalog.cleaned_spam_emails`` over them; later jobs read it by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import corpus as ops
from textsieve.operators import features
from textsieve.operators.features import tokenize
from textsieve.operators.split import hash_split, random_split
from textsieve.sources.catalog import VersionedTable, publish_table
from textsieve.sources.loading import LoadedSources, load_sources, read_table, sample_source
from textsieve.sources.specs import DEFAULT_SOURCES, SourceSpec, source_by_name
from textsieve.session import ensure_checkpoint_dir, workspace

CATALOG_DB = "spam_ml_catalog"
CORPUS_TABLE = "cleaned_spam_emails"


def loaded(spark: SparkSession, root: str, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> LoadedSources:
    return load_sources(spark, root, sources)


def raw_rows(spark: SparkSession, root: str, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> DataFrame:
    """Mapped ``(source, text, label)`` rows of every loaded source, repeats kept."""
    return loaded(spark, root, sources).rows


def cleaned_rows(spark: SparkSession, root: str, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> DataFrame:
    """Cleaned, length-filtered, binarised rows with their source, before de-duplication."""
    return ops.clean_rows(raw_rows(spark, root, sources))


def corpus(spark: SparkSession, root: str, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> DataFrame:
    """The cleaned corpus ``(text, label)`` computed from the sources (not published)."""
    return ops.clean_corpus(raw_rows(spark, root, sources))


def corpus_location(spark: SparkSession, root: str) -> str:
    return f"{workspace(spark, root)}/tables/{CATALOG_DB}/{CORPUS_TABLE}"


def corpus_table(spark: SparkSession, root: str) -> VersionedTable:
    """The corpus as last published, without contributions."""
    return VersionedTable(spark, corpus_location(spark, root))


def source_status_table(spark: SparkSession, root: str) -> VersionedTable:
    """Which sources went into the published corpus, and why others did not."""
    return VersionedTable(spark, f"{corpus_location(spark, root)}_sources")


# ---- queries -------------------------------------------------------------


def build_clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read the five sources, clean, filter short texts, de-duplicate, publish; return the table.

    The status of every source is written beside the corpus.
    """
    result = loaded(spark, root)
    source_status_table(spark, root).commit(result.status)
    typed = ops.clean_corpus(result.rows).select(F.col("text").cast("string"), F.col("label").cast("int"))
    return publish_table(spark, typed, CATALOG_DB, CORPUS_TABLE, corpus_location(spark, root))


def publish_corpus_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the corpus (idempotently) and read it back by its catalog name."""
    build_clean_corpus(spark, root)
    return spark.table(f"{CATALOG_DB}.{CORPUS_TABLE}")


def load_sources_report(spark: SparkSession, root: str) -> DataFrame:
    """Per configured source: loaded / skipped / failed, the reason and its row count."""
    return loaded(spark, root).status


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every mapped row of every loaded source with its source name (bag union)."""
    return raw_rows(spark, root)


def map_source_columns(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """The mapped ``(text, label)`` rows of one source, or of every loaded source when none is named."""
    specs = DEFAULT_SOURCES if source is None else (source_by_name(source),)
    return load_sources(spark, root, specs, apply_sampling=False).rows.select("text", "label")


def sample_mail_archive(spark: SparkSession, root: str, limit: int | None = None, sample_size: int | None = None, seed: int = 42) -> DataFrame:
    """Cap and sample the mail archive; by default with its configured limit and sample size."""
    spec = source_by_name("mail_archive")
    limit = spec.sample_limit if limit is None else limit
    sample_size = spec.sample_size if sample_size is None else sample_size
    return sample_source(read_table(spark, root, "mail_archive"), limit, sample_size, seed)


def constant_label_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with the unlabelled mail archive included as ham (constant label 0)."""
    sources = tuple(s.with_constant_label("0") if s.name == "mail_archive" else s for s in DEFAULT_SOURCES)
    return corpus(spark, root, sources)


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    """How the spam substring rule maps every raw label value of each source (null is one value)."""
    return ops.binarize_label_report(raw_rows(spark, root))


def map_label_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw label values per source through the explicit value maps; unknown values map to null."""
    return ops.map_label_values_report(raw_rows(spark, root))


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before cleaning, corpus rows after cleaning and de-duplication, and the rows removed."""
    return ops.cleaning_counts(raw_rows(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows per label, keyed by label."""
    return ops.class_distribution(corpus(spark, root))


def class_distribution_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows and distinct cleaned texts per source and label, before cross-source de-duplication."""
    return ops.class_distribution_by_source(cleaned_rows(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts labelled both spam and ham by different rows, with their sources."""
    return ops.label_conflicts(cleaned_rows(spark, root))


def cross_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned texts shared by each pair of loaded sources, to see how much sources repeat."""
    result = loaded(spark, root)
    return ops.cross_source_overlap(ops.clean_rows(result.rows), result.loaded)


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, kept and distinct rows each configured source contributes; zero for skipped sources."""
    result = loaded(spark, root)
    return ops.source_counts(result.status, result.rows)


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts per labelled source: nulls, short texts, repeats, unknown and conflicting labels."""
    result = loaded(spark, root)
    return ops.validate_sources(result.rows, result.status.where("status = 'loaded'"))


def tokenize_messages(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and stop-word-filtered tokens of every corpus text, order and repeats kept."""
    return tokenize(corpus(spark, root)).select("text", "tokens", "filtered_tokens")


def top_terms_per_class(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k filtered tokens found in most spam texts and in most ham texts."""
    return features.top_terms_per_class(tokenize(corpus(spark, root)), k)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct filtered tokens per source and overall, to size the hash space."""
    result = loaded(spark, root)
    found = features.vocabulary_size(tokenize(ops.clean_rows(result.rows)))
    names = result.status.where("status = 'loaded'").select("source").union(spark.createDataFrame([("all",)], "source string"))
    return names.join(found, "source", "left").fillna(0, ["distinct_tokens", "tokens"])


def hashed_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filtered-token counts per hash bucket of every corpus text, in long form."""
    ensure_checkpoint_dir(spark)
    texts = corpus(spark, root).select("text").checkpoint()
    return features.hashed_term_counts(tokenize(features.in_small_parts(texts)))


def bucket_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Hash buckets shared by several distinct corpus tokens, to judge whether 10,000 buckets suffice."""
    return features.bucket_collisions(tokenize(corpus(spark, root)))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus row with its reproducible hash split, about 80% train and 20% test."""
    return hash_split(corpus(spark, root))


def random_split_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Spark's seeded randomSplit of the published corpus (legacy split; depends on partitioning).

    The corpus is published first only if it never was.
    """
    table = corpus_table(spark, root)
    return random_split(table.read() if table.exists() else build_clean_corpus(spark, root))
