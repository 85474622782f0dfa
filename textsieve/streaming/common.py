"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textsieve.session import is_file, workspace
from textsieve.sources.loading import table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` with the table's own schema."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_dirs(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    """Checkpoint and sink folders of a streaming job."""
    base = f"{workspace(spark, root)}/streams/{job}"
    return f"{base}/checkpoint", f"{base}/sink"


def processing_trigger(every: str | None) -> dict:
    """Read the files present and end or, given an interval such as '1 minute', look for new ones until stopped."""
    return {"processingTime": every} if every else {"availableNow": True}


def run_available(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended or been stopped. If one fails, stop the others and surface its failure."""
    try:
        while running := [query for query in queries if query.isActive]:
            running[0].awaitTermination(1)
            for query in queries:
                _raise_failure(query)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        _raise_failure(query)


def _raise_failure(query: StreamingQuery) -> None:
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
