"""Label rules: the spam substring rule, explicit value maps,
user-report verdicts and community-contribution labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsieve.functions.text import strip_edges

# A raw label is spam when its string form contains 'spam' or '1' (case-sensitive).
SPAM_PATTERN = "spam|1"

# Normalised user-report verdicts and the label they give.
VERDICT_LABELS = {"spam": 1, "phishing": 1, "not_spam": 0, "ham": 0}

# Normalised community-contribution labels and the label they give.
CONTRIBUTION_LABELS = {"spam": 1, "1": 1, "phish": 1, "ham": 0, "0": 0, "not spam": 0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize_label(c) -> Column:
    """1 if the value as a string contains 'spam' or '1' anywhere, else 0; null gives 0."""
    return F.when(_col(c).cast("string").rlike(SPAM_PATTERN), F.lit(1)).otherwise(F.lit(0))


def _lookup(key: Column, mapping: Mapping[str, int]) -> Column:
    expr = None
    for value, label in mapping.items():
        cond = key == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return (expr if expr is not None else F.lit(None)).cast("int")


def map_label_value(c, mapping: Mapping[str, int]) -> Column:
    """Map a raw label through ``mapping`` after stripping edge white space and lower-casing.

    Unknown values, empty and null included, give null so they can be filtered out.
    """
    return _lookup(F.lower(strip_edges(_col(c))), mapping)


def normalize_verdict(c) -> Column:
    """Edge white space removed, lower-cased, inner spaces turned into '_'; null stays null."""
    return F.regexp_replace(F.lower(strip_edges(_col(c))), " ", "_")


def verdict_label(c) -> Column:
    """Label of a report verdict: spam/phishing 1, not_spam/ham 0, anything else null."""
    return _lookup(normalize_verdict(c), VERDICT_LABELS)


def contribution_label(c) -> Column:
    """Label of a community contribution; null marks an unusable label."""
    return _lookup(F.lower(strip_edges(_col(c))), CONTRIBUTION_LABELS)
