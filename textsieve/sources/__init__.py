"""Message sources: the registry of configured sources, loading them under their
column maps, and the catalog tables the jobs publish."""

from textsieve.sources.catalog import VersionedTable, publish_table
from textsieve.sources.loading import (
    LoadedSources,
    load_sources,
    map_source_columns,
    read_csv_source,
    read_table,
    sample_source,
    table_path,
    union_sources,
)
from textsieve.sources.specs import DEFAULT_SOURCES, SourceSpec, labelled_sources, source_by_name

__all__ = [
    "DEFAULT_SOURCES",
    "LoadedSources",
    "SourceSpec",
    "VersionedTable",
    "labelled_sources",
    "load_sources",
    "map_source_columns",
    "publish_table",
    "read_csv_source",
    "read_table",
    "sample_source",
    "source_by_name",
    "table_path",
    "union_sources",
]
