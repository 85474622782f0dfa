"""Quality rules whose limits adapt to each language and source.

A first pass summarises simple text ratios per (language, source) in KLL
quantile sketches. Sketches merge, so each task sends one small sketch per
group whatever the number of rows, and groups too small to judge by take the
merged sketch of their language, or of the whole corpus. A limit lies a few
spreads beyond the median, where the spread follows from the distance between
the median and a quartile. Ordinary text therefore stays whatever a group's
habits are, a group is never cut by a fixed share, and junk does not widen the
limits unless it fills a quarter of the group. Texts that fail a base rule are
left out of the sketches. The second pass joins the limits to the documents and
decides.

Two fixed base rules come first: a text of fewer than 10 words fails, and so
does one in which over a fifth of the words lie in repeated five-word runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.words import let, repeated_words, words
from textsieve.session import ensure_checkpoint_dir

# Ratios judged, each with the least spread assumed for it: a group whose texts
# all have the same value must not reject everything that differs slightly.
LEAST_SPREAD = {
    "symbols_per_word": 0.1,
    "capitals_per_char": 0.05,
    "duplicate_line_share": 0.15,
    "chars_per_word": 1.0,
}
SPREADS = 4.0
# A spread is the distance from the median to the 90th percentile of a normal distribution with the group's quartiles.
SPREAD_PER_QUARTILE = 1.9
MIN_GROUP_ROWS = 200
SKETCH_SIZE = 400
# Limits are a few doubles per group; up to this many groups they are broadcast, beyond it joined by shuffle.
MAX_BROADCAST_GROUPS = 20_000


def text_counts(text: Column) -> Column:
    """Struct of counts over a whole text; all 0 for null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, equal to an earlier line), ``n_capitals`` and
    ``n_repeat_words`` (words in five-word runs that occur twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    kept_chars = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")
    long = lambda column: column.cast("bigint")

    def counts(w: Column) -> Column:
        return F.struct(
            long(F.size(w)).alias("n_words"),
            long(F.length(F.array_join(w, ""))).alias("word_chars"),
            long(repeated_words(w, 5)).alias("n_repeat_words"),
        )

    return F.struct(
        let(words(text), counts).alias("in_words"),
        let(
            lines,
            lambda all_lines: F.struct(
                long(F.size(all_lines)).alias("n_lines"),
                long(F.size(all_lines) - F.size(F.array_distinct(all_lines))).alias("n_dup_lines"),
            ),
        ).alias("in_lines"),
        kept_chars(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept_chars(r"[^\p{Lu}]+").alias("n_capitals"),
    )


def _base_failed(counts: Column) -> Column:
    n_words, n_repeat = counts["in_words"]["n_words"], counts["in_words"]["n_repeat_words"]
    return (n_words < 10) | (100 * n_repeat > 20 * n_words)


def _ratios(counts: Column) -> dict[str, Column]:
    """Ratios by name; null where a text has no words."""
    in_words, in_lines = counts["in_words"], counts["in_lines"]
    return {
        "symbols_per_word": F.try_divide(counts["n_symbols"], in_words["n_words"]),
        "capitals_per_char": F.try_divide(counts["n_capitals"], in_words["word_chars"]),
        "duplicate_line_share": F.try_divide(in_lines["n_dup_lines"], in_lines["n_lines"]),
        "chars_per_word": F.try_divide(in_words["word_chars"], in_words["n_words"]),
    }


def group_limits(docs: DataFrame, text: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """``(group, limits)``: per group and ratio the lowest and highest value still accepted.

    ``group`` is a struct of the group columns, nulls being a value of their
    own. The first group column is the coarser one (language) that small
    groups fall back to. Groups whose texts all fail the base rules are left out.
    """
    names = list(LEAST_SPREAD)
    keys = F.struct(*[docs[c].cast("string").alias(f"g{i}") for i, c in enumerate(groups)])
    counted = docs.select(keys.alias("group"), text_counts(docs[text]).alias("counts"))
    # Sketches skip nulls. A filter instead would be moved before the counts and compute them twice.
    judged = {n: F.when(~_base_failed(F.col("counts")), ratio) for n, ratio in _ratios(F.col("counts")).items()}
    sketched = (
        counted.select("group", *[judged[n].alias(n) for n in names])
        .groupBy("group")
        .agg(F.count("chars_per_word").alias("rows"), *[F.kll_sketch_agg_double(n, SKETCH_SIZE).alias(n) for n in names])
        .where("rows > 0")
    )
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketched.checkpoint()
    merged = [F.kll_merge_agg_double(n, SKETCH_SIZE).alias(f"{n}_merged") for n in names]
    coarse = sketched.groupBy(F.struct(F.col("group.g0")).alias("coarse")).agg(F.sum("rows").alias("coarse_rows"), *merged)
    overall = sketched.agg(*[F.kll_merge_agg_double(n, SKETCH_SIZE).alias(f"{n}_all") for n in names])

    def limits(name: str) -> Column:
        sketch = (
            F.when(F.col("rows") >= MIN_GROUP_ROWS, F.col(name))
            .when(F.col("coarse_rows") >= MIN_GROUP_ROWS, F.col(f"{name}_merged"))
            .otherwise(F.col(f"{name}_all"))
        )
        at = lambda rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
        spread = lambda distance: SPREADS * F.greatest(SPREAD_PER_QUARTILE * distance, F.lit(LEAST_SPREAD[name]))
        return F.struct(
            (at(0.5) - spread(at(0.5) - at(0.25))).alias("low"), (at(0.5) + spread(at(0.75) - at(0.5))).alias("high")
        ).alias(name)

    return (
        sketched.join(coarse, F.struct(F.col("group.g0")) == F.col("coarse"))
        .join(F.broadcast(overall))  # one row
        .select("group", F.struct(*[limits(n) for n in names]).alias("limits"))
    )


def apply_quality_rules(docs: DataFrame, text: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Every row of ``docs`` with its counts and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``, replacing columns of
    those names. Null and empty texts fail the base rules; equal rows get equal
    verdicts; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limits = group_limits(docs, text, groups).checkpoint()
    few = limits.count() <= MAX_BROADCAST_GROUPS
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    carried = [c for c in docs.columns if c not in (*added, "base_failed", "kept")]
    rows = docs.select(
        F.struct(*[docs[c] for c in carried]).alias("row"),
        F.struct(*[docs[c].cast("string").alias(f"g{i}") for i, c in enumerate(groups)]).alias("own_group"),
        text_counts(docs[text]).alias("counts"),
    )
    joined = rows.join(F.broadcast(limits) if few else limits, F.col("own_group") == F.col("group"), "left")
    in_words, in_lines = F.col("counts.in_words"), F.col("counts.in_lines")
    base_failed = _base_failed(F.col("counts"))
    within = F.lit(True)
    for name, ratio in _ratios(F.col("counts")).items():
        limit = F.col("limits")[name]
        within = within & F.coalesce(ratio.between(limit["low"], limit["high"]), F.lit(True))
    return joined.select(
        *[F.col("row")[c].alias(c) for c in carried],
        in_words["n_words"].alias("n_words"),
        in_words["word_chars"].alias("word_chars"),
        F.col("counts.n_symbols").alias("n_symbols"),
        in_lines["n_dup_lines"].alias("n_dup_lines"),
        in_words["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & within).alias("kept"),
    )
