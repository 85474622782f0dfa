"""Column expressions on the words of a text, evaluated inside Spark's JVM.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    The optimizer may otherwise copy the expression into each use, also into
    functions that run once per array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def window_hashes(word_array: Column, length: int) -> Column:
    """64-bit hash of each run of ``length`` words, by start; empty for fewer words."""
    starts = F.when(F.size(word_array) >= length, F.sequence(F.lit(1), F.size(word_array) - (length - 1)))
    return F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(F.slice(word_array, i, length))),
        F.array().cast("array<bigint>"),
    )


def repeated_words(word_array: Column, length: int) -> Column:
    """Number of words that lie in a run of ``length`` words found at least twice in the array.

    The first occurrence counts too. Runs are compared by a 64-bit hash.
    """

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(length)), F.lit(length))),
            F.lit(0),
            lambda total, n: total + n,
        )

    def repeated_starts(ordered: Column) -> Column:
        same = lambda e, other: F.coalesce(other["run"] == e["run"], F.lit(False))
        found = F.filter(ordered, lambda e, i: same(e, F.get(ordered, i - 1)) | same(e, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(found, lambda e: e["at"]))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    return let(window_hashes(word_array, length), count)
