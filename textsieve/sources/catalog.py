"""Catalog tables.

A table lives in version folders below one location. Each change writes a
complete new version next to the earlier ones; Spark's ``_SUCCESS`` marker
shows that a version was fully written, and the newest such version is
current. Readers therefore see one whole version, results read earlier stay
readable, a crashed write is ignored, and the table can be found again by a
later job from storage alone. Nothing here deletes old versions: remove them
by a retention rule once no job reads them any more.

``publish_table`` writes a version and declares an external catalog table over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textsieve.session import list_children, path_exists


def _ddl_columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _replace_name(spark: SparkSession, database: str, name: str, location: str) -> str:
    """Free ``database.name`` of an earlier table or view and return it quoted; files stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    quoted = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(quoted):
        kind = "VIEW" if spark.catalog.getTable(quoted).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {quoted}")
    return quoted


def register_table(spark: SparkSession, database: str, table: str, location: str, columns_ddl: str) -> None:
    """Declare ``database.table`` as an external Parquet table over ``location``, replacing an earlier one.

    A database created here lives in the folder above the table's location, next to its tables.
    """
    quoted = _replace_name(spark, database, table, location.rstrip("/").rsplit("/", 1)[0])
    spark.sql(f"CREATE TABLE {quoted} ({columns_ddl}) USING parquet LOCATION '{location}'")


def register_view(spark: SparkSession, database: str, view: str, location: str, query: str) -> DataFrame:
    """Declare ``database.view`` over ``query``, replacing an earlier table or view, and return it.

    ``location`` is the database's folder if it is created here.
    """
    quoted = _replace_name(spark, database, view, location)
    spark.sql(f"CREATE VIEW {quoted} AS {query}")
    return spark.table(quoted)


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Write ``df`` as the current version below ``location`` and return it by its name ``database.table``.

    A rerun leaves the same rows under the name, never those of two runs.
    """
    VersionedTable(spark, location, database, table).commit(df)
    return spark.table(f"`{database}`.`{table}`")


class VersionedTable:
    """A keyed table under ``location`` whose updates write whole new versions."""

    PREFIX = "v="

    def __init__(self, spark: SparkSession, location: str, database: str | None = None, table: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.table = table

    def _versions(self) -> list[int]:
        """Numbers of all version folders, newest first, crashed writes included."""
        names = [n[len(self.PREFIX):] for n in list_children(self.spark, self.location) if n.startswith(self.PREFIX)]
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def current_version(self) -> int | None:
        for version in self._versions():
            if path_exists(self.spark, f"{self.version_path(version)}/_SUCCESS"):
                return version
        return None

    def version_path(self, version: int) -> str:
        return f"{self.location}/{self.PREFIX}{version:08d}"

    def current_path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no complete version under {self.location}")
        return self.version_path(version)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and point the catalog table at it."""
        path = self.version_path(max(self._versions(), default=0) + 1)
        df.write.parquet(path)
        if self.database and self.table:
            register_table(self.spark, self.database, self.table, path, _ddl_columns(df))
        return self.spark.read.parquet(path)

    def upsert(self, updates: DataFrame, key: Sequence[str], prefer_update: bool = True) -> DataFrame:
        """Replace rows whose key appears in ``updates`` and add the new keys.

        When ``prefer_update`` is False, existing rows win and only new keys are added.
        """
        if not self.exists():
            return self.commit(updates)
        current = self.read()
        key = list(key)
        if prefer_update:
            kept = current.join(updates.select(*key), key, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = current.unionByName(updates.join(current.select(*key), key, "left_anti"))
        return self.commit(merged)
