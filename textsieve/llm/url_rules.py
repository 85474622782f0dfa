"""Allow and block rules for URLs, given and learned.

Given rules name a host and the beginning of a path. Where none fits, learned
rules decide: frequent combinations of URL tokens that point to unwanted pages,
mined from labelled URLs by FP-growth and pruned by support and confidence. A
URL meets a learned rule when it has all its tokens; the rules are found
through an inverted index from token to rule, or by a join on tokens if there
are many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.html_text import host_of
from textsieve.session import ensure_checkpoint_dir

UNWANTED = "=unwanted"
# Up to this many learned rules are sent to every task.
MAX_INDEXED_RULES = 20_000
# Tokens of a URL that are told apart.
HOST_LABELS, FOLDERS = 5, 8


class PathRule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


def path_of(url: Column) -> Column:
    """Path after the host up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its host, the host's last labels, and the path's first folders, bare numbers left out.

    What follows the first folders is one more token, so a URL has a bounded number of tokens.
    """
    named = lambda kind, values: F.transform(values, lambda value: F.concat(F.lit(kind), value))
    labels = F.reverse(F.slice(F.reverse(F.split(host, r"\.")), 1, HOST_LABELS))
    folders = F.filter(F.split(path, "/"), lambda folder: ~folder.rlike(r"\A(\d+(\.\w+)?)?\z"))
    deeper = F.array_join(F.slice(folders, FOLDERS + 1, 1_000_000), "/")
    tokens = F.concat(
        named("host:", F.array(host)), named("label:", labels), named("folder:", F.slice(folders, 1, FOLDERS)), named("deeper:", F.array(deeper))
    )
    return F.array_distinct(F.filter(tokens, lambda token: ~token.rlike(r"\A\w+:(\d+(\.\w+)?)?\z")))


def learn_block_rules(labelled: DataFrame, min_confidence: float = 0.6, min_urls: int = 25) -> DataFrame:
    """``(tokens, confidence)`` of rules whose URLs are mostly unwanted, from ``labelled(url, unwanted)``.

    Counts cover all labelled URLs, repeated ones each time, and a rule needs
    ``min_urls`` unwanted ones however many there are in all, so that small hosts
    get rules too. A rule is dropped if it has at most the confidence of the rule
    with one token less. Tokens that always occur together are mined as one, since
    all their combinations say the same; each then gets the rules found for it.
    Without labelled URLs there are no rules.
    """
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    urls = labelled.select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), F.coalesce("unwanted", F.lit(False)).alias("unwanted"))
    urls = urls.where("size(tokens) > 0").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    count = urls.count()
    if count < min_urls:
        return spark.createDataFrame([], "tokens array<string>, confidence double")
    each = urls.select("id", F.explode("tokens").alias("token"))
    # Tokens of the same URLs have the same number of them and the same sums of two hashes.
    where = each.groupBy("token").agg(
        F.count("*").alias("urls"), F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("other")
    )
    together = where.where(F.col("urls") >= min_urls).groupBy("urls", "one", "other").agg(F.sort_array(F.collect_list("token")).alias("members"))
    together = together.select(F.col("members")[0].alias("item"), "members").checkpoint()
    items = each.join(together.select("item", F.explode("members").alias("token")), "token").groupBy("id").agg(F.collect_set("item").alias("items"))
    mark = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = items.join(urls.select("id", mark.alias("mark")), "id").select(F.concat("items", "mark").alias("items")).checkpoint()
    found_in = baskets.count()
    if found_in < min_urls:
        return spark.createDataFrame([], "tokens array<string>, confidence double")
    # Half a URL less, as the share is multiplied by the count again and rounded up.
    model = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / found_in, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.array_contains("consequent", UNWANTED))
    found = found.select(F.array_sort("antecedent").alias("tokens"), "confidence").checkpoint()
    shorter = found.select(F.col("tokens").alias("rest"), F.col("confidence").alias("sure"))
    without_one = found.select("tokens", "confidence", F.explode("tokens").alias("token"))
    without_one = without_one.select("tokens", "confidence", F.array_remove("tokens", F.col("token")).alias("rest"))
    covered = without_one.join(shorter, "rest").where("sure >= confidence").select("tokens")
    kept = found.join(covered, "tokens", "left_anti")
    # One rule for each way to pick a token from those that stand behind the rule's items.
    behind = kept.select("tokens", "confidence", F.explode("tokens").alias("item")).join(together, "item")
    behind = behind.groupBy("tokens", "confidence").agg(F.collect_list("members").alias("choices"))
    add = lambda picked, members: F.flatten(F.transform(picked, lambda p: F.transform(members, lambda m: F.array_append(p, m))))
    ways = F.aggregate("choices", F.array(F.array().cast("array<string>")), add)
    return behind.select(F.explode(ways).alias("tokens"), "confidence").select(F.array_sort("tokens").alias("tokens"), "confidence").checkpoint()


def _fitting_token_sets(token_sets: DataFrame, learned: DataFrame) -> DataFrame:
    """Distinct ``url_tokens`` that have all tokens of a learned rule; each rule is looked up by its rarest token."""
    by_token = learned.select("tokens", F.explode("tokens").alias("token"))
    uses = by_token.groupBy("token").agg(F.count("*").alias("uses"))
    keyed = by_token.join(uses, "token").groupBy("tokens").agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    met = token_sets.distinct().select("url_tokens", F.explode("url_tokens").alias("token")).join(keyed, "token")
    return met.where(F.size(F.array_except("tokens", "url_tokens")) == 0).select("url_tokens").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[PathRule], learned: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``, replacing columns of those names.

    The longest given rule that fits wins and is named in ``rule``; otherwise a
    URL is blocked if a learned rule fits, else allowed. A null URL, or one
    without ``://``, has an empty host and path. Each repeated row is judged anew.
    """
    carried = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    indexed = [row["tokens"] for row in learned.select("tokens").limit(MAX_INDEXED_RULES + 1).collect()]
    many = len(indexed) > MAX_INDEXED_RULES
    index: dict[str, list[int]] = {}
    for number, tokens in enumerate([] if many else indexed):
        for token in tokens:
            index.setdefault(token, []).append(number)
    needed = [len(tokens) for tokens in ([] if many else indexed)]

    @F.pandas_udf("boolean")
    def blocked(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def fits(tokens: Sequence[str]) -> bool:
            met = Counter(number for token in tokens for number in index.get(token, ()))
            return any(n == needed[number] for number, n in met.items())

        for batch in urls:
            yield batch.map(fits).astype(bool)

    row = F.struct(*[pages[c] for c in carried]).alias("row")
    split = pages.select(row, host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    given = [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    tokens_of_url = url_tokens(F.col("host"), F.col("path"))
    if many:
        split = split.withColumn("url_tokens", tokens_of_url)
        fitting = _fitting_token_sets(split.select("url_tokens"), learned).withColumn("fits", F.lit(True))
        split = split.join(fitting, "url_tokens", "left")
    by_tokens = F.when(F.col("fits") if many else blocked(tokens_of_url), "block").otherwise("allow")
    judged = split.withColumn("given", F.coalesce(*given, F.lit(None).cast("struct<rule: string, verdict: string>"))).withColumn("by_tokens", by_tokens)
    return judged.select(
        *[F.col("row")[c].alias(c) for c in carried],
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "by_tokens").alias("verdict"),
    )
