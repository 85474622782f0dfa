"""Reading large CSV files whose quoted fields span lines, by many tasks at once.

A line break ends a record only outside quotes, and whether a line begins inside
quotes depends on everything before it. Each line, however, does only one of
four things to that state: keep it, turn it, open or close. These combine in any
grouping, so every block of a file is summed up on its own, a short table of
blocks tells in which state each of them begins, and then all lines know theirs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

FIELD_END = r"(?=,|\r?\z)"
# From within a quoted field to its closing quote; other quotes inside it are text.
REST_OF_FIELD = rf'[^"]*+(?:"(?!,|\r?\z)[^"]*+)*+"{FIELD_END}'


def _open_after(line: Column) -> Column:
    """Whether a quoted field is still open at the end of a line that begins outside quotes."""
    return F.regexp_replace(line, rf'(^|,)"{REST_OF_FIELD}', "$1").rlike('(^|,)"')


def _states(frame: WindowSpec) -> tuple[Column, Column]:
    """State after the frame's rows if it was outside quotes before them, and if it was inside.

    Rows say with ``from_outside`` and ``from_inside`` where they lead to.
    """
    # The last row that leads to one state from both decides; after it, only turns matter.
    fixed = F.last(F.when(F.col("from_outside") == F.col("from_inside"), F.struct("from_outside", "turns")), ignorenulls=True).over(frame)
    turned = F.coalesce(F.last("turns").over(frame), F.lit(0)) - F.coalesce(fixed["turns"], F.lit(0))
    start = lambda state: (F.coalesce(fixed["from_outside"], F.lit(state)).cast("int") + turned) % 2 == 1
    return start(False), start(True)


def _with_turns(rows: DataFrame, window: WindowSpec) -> DataFrame:
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int"))
    return rows.withColumn("turns", turns.over(window.rowsBetween(Window.unboundedPreceding, 0)))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, header, record)``: every record of UTF-8 CSV files as text, line breaks within quotes included.

    ``header`` marks the first record of each file. Fields are separated by
    commas, and quotes within quoted fields are doubled. Empty lines between
    records are no records. If a file's lines end with ``\\r\\n``, such line
    breaks within quotes become ``\\n``, as in Spark's own reader. The files are
    read in blocks by many tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),  # in order within a block
        F.col("value").alias("line"),
    )
    single = F.replace("line", F.lit('""'), F.lit(""))  # a doubled quote changes nothing
    closed = F.regexp_replace(single, rf"\A{REST_OF_FIELD}", "")
    lines = lines.withColumns({"from_outside": _open_after(single), "from_inside": (closed == single) | _open_after(closed)})

    in_block = Window.partitionBy("file", "block").orderBy("place")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    lines = _with_turns(lines, in_block)
    outside, inside = _states(before)
    lines = lines.select("file", "block", "place", "line", "from_outside", "from_inside", outside.alias("if_outside"), inside.alias("if_inside"))

    # One row for each block: where it leads to, and how many records begin in it, for both states it may begin in.
    last = lambda name: F.max_by(name, "place")
    after = lambda state: F.when(last(state), last("from_inside")).otherwise(last("from_outside"))
    blocks = lines.groupBy("file", "block").agg(
        after("if_outside").alias("from_outside"),
        after("if_inside").alias("from_inside"),
        F.count_if(~F.col("if_outside")).alias("begun_outside"),
        F.count_if(~F.col("if_inside")).alias("begun_inside"),
        F.min_by(F.col("line").endswith("\r"), "place").alias("two_ends"),
    )
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _with_turns(blocks, in_file).withColumn("inside", _states(before)[0])
    begun = F.when(F.col("inside"), F.col("begun_inside")).otherwise(F.col("begun_outside"))
    # What a block holds before its first record belongs to the last record begun in an earlier one.
    earlier = F.last(F.when(begun > 0, F.struct("block", begun.alias("number"))), ignorenulls=True).over(before)
    two_ends = F.first("two_ends").over(in_file)
    blocks = blocks.select("file", "block", "inside", earlier.alias("earlier"), two_ends.alias("two_ends"))

    begins = F.when(F.col("inside"), ~F.col("if_inside")).otherwise(~F.col("if_outside"))
    number = F.sum(begins.cast("bigint")).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    numbered = lines.join(blocks, ["file", "block"]).withColumn("own", F.struct("block", number.alias("number")))
    owner = F.when(F.col("own.number") > 0, F.col("own")).otherwise(F.col("earlier"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))["line"]
    records = numbered.groupBy("file", "two_ends", owner.alias("owner")).agg(F.array_join(parts, "\n").alias("record"))
    one_end = F.regexp_replace(F.replace("record", F.lit("\r\n"), F.lit("\n")), r"\r\z", "")
    return records.select(
        "file",
        ((F.col("owner.block") == 0) & (F.col("owner.number") == 1)).alias("header"),
        F.when(F.col("two_ends"), one_end).otherwise(F.col("record")).alias("record"),
    ).where("header or record <> ''")


def read_csv_in_blocks(spark: SparkSession, path: str, columns: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """The rows of headed CSV files with these columns as strings; ``options`` are those of Spark's CSV parser."""
    names = [f"c{i}" for i in range(len(columns))]
    parsed = F.from_csv("record", F.lit(", ".join(f"{name} string" for name in names)), dict(options))
    rows = csv_records(spark, path).where("not header").select(parsed.alias("row"))
    return rows.select(*[F.col("row")[name].alias(column) for name, column in zip(names, columns)])
