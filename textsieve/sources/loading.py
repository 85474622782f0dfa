"""Loading configured sources under their column maps.

A source is read with every column as a string, a clashing column is dropped,
mapped columns are renamed, and the source is checked for the corpus columns
before use. ``load_sources`` returns both a per-source status report and the
stacked ``(source, text, label)`` rows of every source that loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.session import path_exists
from textsieve.sources.csv_records import read_csv_in_blocks
from textsieve.sources.specs import DEFAULT_SOURCES, SourceSpec

CORPUS_COLUMNS = ("text", "label")
LARGE_FILE_BYTES = 128 << 20

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """Where source ``name`` lies below ``root``: its Parquet files, else its CSV files if there are any."""
    csv = f"{root.rstrip('/')}/{name}.csv"
    return csv if not path_exists(spark, table_path(root, name)) and path_exists(spark, csv) else table_path(root, name)


def sources_state(spark: SparkSession, root: str, sources: Sequence[SourceSpec] = DEFAULT_SOURCES) -> str:
    """A short text that changes whenever a file of the sources is added, replaced or removed.

    Spark lists the files; only their paths, sizes and times are read.
    """
    paths = [p for p in (source_path(spark, root, s.name) for s in sources) if path_exists(spark, p)]
    if not paths:
        return "no files"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "{} files, {}".format(*files.agg(F.count(F.lit(1)), digest).first())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_csv_source(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    escape: str = '"',
    encoding: str = "UTF-8",
    **options: str,
) -> DataFrame:
    """Read a headed CSV with every column as a string.

    Quoted fields may span lines and use doubled quotes, which the default CSV
    options would split into broken rows. Spark reads each such file in one
    task, so files of over 128 MB are cut into records by many tasks
    first. That needs UTF-8, and no options but those named here.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", escape)
        .option("encoding", encoding)
        .option("inferSchema", "false")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    whole = reader.csv(path)
    if multi_line and escape == '"' and encoding.upper() == "UTF-8" and not options and _has_large_file(spark, path):
        return read_csv_in_blocks(spark, path, whole.columns, {"escape": escape, "multiLine": "true"})
    return whole


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Whether a file below ``path`` is too large for one task."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    return (largest or 0) > LARGE_FILE_BYTES


def map_source_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Drop columns named like a map target that are not map keys, then rename mapped columns.

    Names match exactly; absent keys are ignored. All other columns are kept,
    so callers project what they need.
    """
    targets = set(column_map.values())
    clashing = [c for c in df.columns if c in targets and c not in column_map]
    if clashing:
        df = df.drop(*clashing)
    present = {src: dst for src, dst in column_map.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def missing_corpus_columns(df: DataFrame) -> list[str]:
    return [c for c in CORPUS_COLUMNS if c not in df.columns]


def _cap_rows(df: DataFrame, limit: int, salt: str) -> DataFrame:
    """The ``limit`` rows of smallest seeded hash, chosen without a single-task sort.

    Rows are spread over 65,536 hash ranges; counting per range (partial
    aggregation, a 65,536-row result) finds the range where the limit falls,
    and only that range is ordered exactly.
    """
    h = F.xxhash64(F.lit(salt), *[F.col(c) for c in df.columns])
    keyed = df.withColumn("_h", h).withColumn("_r", F.shiftright(F.col("_h"), 48))
    counts = sorted((r["_r"], r["count"]) for r in keyed.groupBy("_r").count().collect())
    total = sum(c for _, c in counts)
    if total <= limit:
        return df
    below, cut = 0, None
    for rng, cnt in counts:
        if below + cnt >= limit:
            cut = rng
            break
        below += cnt
    whole = keyed.where(F.col("_r") < cut)
    edge = keyed.where(F.col("_r") == cut).orderBy("_h", *df.columns).limit(limit - below)
    return whole.unionByName(edge).drop("_h", "_r")


def sample_source(df: DataFrame, sample_limit: int | None, sample_size: int | None, seed: int = 42) -> DataFrame:
    """Cap a source at ``sample_limit`` rows and optionally keep a Bernoulli sample of them.

    A missing or non-positive limit returns every row. Otherwise the source is cut
    to ``min(limit, rows)`` rows chosen by a seeded hash; then, only when
    ``0 < sample_size <= sample_limit``, each kept row stays with probability
    ``sample_size / sample_limit``. The same data, parameters and seed give the same rows.
    """
    if not sample_limit or sample_limit <= 0:
        return df
    capped = _cap_rows(df, sample_limit, f"cap:{seed}")
    if sample_size and 0 < sample_size <= sample_limit:
        # Each copy of a row is drawn by a hash of its values and its number, so partitioning has no influence.
        copies = capped.groupBy(*capped.columns).agg(F.count(F.lit(1)).alias("_n"))
        copies = copies.select(*capped.columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
        drawn = F.pmod(F.xxhash64(F.lit(f"sample:{seed}"), "_copy", *capped.columns), F.lit(2**32)) / F.lit(2.0**32)
        capped = copies.where(drawn < sample_size / sample_limit).drop("_copy")
    return capped


Reader = Callable[[SparkSession, SourceSpec], DataFrame]


def parquet_reader(root: str) -> Reader:
    """Read each source from ``root/<name>.parquet``."""
    return lambda spark, spec: read_table(spark, root, spec.name)


def folder_reader(root: str) -> Reader:
    """Read each source from ``root/<name>.parquet`` or, where that is absent, from a headed CSV ``root/<name>.csv``."""
    from_parquet, from_csv = parquet_reader(root), csv_reader(root)

    def read(spark: SparkSession, spec: SourceSpec) -> DataFrame:
        return (from_csv if source_path(spark, root, spec.name).endswith(".csv") else from_parquet)(spark, spec)

    return read


def csv_reader(root: str, file_names: Mapping[str, str] | None = None) -> Reader:
    """Read each source from a headed CSV file below ``root`` (``<name>.csv`` unless mapped)."""
    names = dict(file_names or {})

    def read(spark: SparkSession, spec: SourceSpec) -> DataFrame:
        path = f"{root.rstrip('/')}/{names.get(spec.name, spec.name + '.csv')}"
        return read_csv_source(spark, path, **dict(spec.csv_options))

    return read


@dataclass
class LoadedSources:
    """Outcome of loading: a status row per configured source and the mapped rows."""

    status: DataFrame  # source, status, reason, rows
    rows: DataFrame  # source, text, label (strings)
    loaded: list[str]


def _prepare(spark: SparkSession, spec: SourceSpec, reader: Reader, apply_sampling: bool):
    try:
        raw = reader(spark, spec)
        raw.schema  # resolve now so unreadable sources fail here
    except (PySparkException, Py4JError) as err:
        return None, ("failed", str(err))
    mapped = map_source_columns(raw, spec.map)
    if spec.constant_label is not None and "label" not in mapped.columns:
        mapped = mapped.withColumn("label", F.lit(spec.constant_label))
    missing = missing_corpus_columns(mapped)
    if missing:
        return None, ("skipped", "missing columns: " + ", ".join(missing))
    if apply_sampling:
        mapped = sample_source(mapped, spec.sample_limit, spec.sample_size)
    out = mapped.select(
        F.lit(spec.name).alias("source"),
        F.col("text").cast("string").alias("text"),
        F.col("label").cast("string").alias("label"),
    )
    return out, ("loaded", None)


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of mapped sources by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)


def load_sources(
    spark: SparkSession,
    root: str | None = None,
    sources: Sequence[SourceSpec] = DEFAULT_SOURCES,
    *,
    reader: Reader | None = None,
    apply_sampling: bool = True,
    on_error: str = "record",
) -> LoadedSources:
    """Load every configured source and report per source whether it loaded.

    Unreadable sources are 'failed' (or raise with ``on_error='raise'``); sources
    lacking ``text`` or ``label`` after mapping are 'skipped' with the missing
    columns as reason. Raises if no source loads.
    """
    if reader is None:
        if root is None:
            raise ValueError("give root or reader")
        reader = folder_reader(root)
    frames, meta, loaded = [], [], []
    for spec in sources:
        frame, (status, reason) = _prepare(spark, spec, reader, apply_sampling)
        if status == "failed" and on_error == "raise":
            raise RuntimeError(f"source {spec.name} cannot be read: {reason}")
        meta.append((spec.name, status, reason))
        if frame is not None:
            frames.append(frame)
            loaded.append(spec.name)
    if not frames:
        raise RuntimeError("no source could be loaded: " + "; ".join(f"{n} {s} ({r})" for n, s, r in meta))
    rows = union_sources(frames)
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    status = (
        spark.createDataFrame(meta, STATUS_SCHEMA)
        .join(counts, "source", "left")
        .select("source", "status", "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )
    return LoadedSources(status=status, rows=rows, loaded=loaded)
