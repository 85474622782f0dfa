"""Cleaning and label rules on hand-made rows, including odd values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textsieve.functions import (
    binarize_label,
    clean_text,
    contribution_label,
    legacy_clean_text,
    normalize_verdict,
    sender_domain,
    verdict_label,
)

CLEANING = [
    ("FREE $500 voucher!!!", "free 500 voucher"),
    ("abcde fghi", "abcde fghi"),
    ("abcde fghij", "abcde fghij"),
    ("abcde fghi\n", "abcde fghi"),
    ("\tsee you at noon", "see you at noon"),
    ("Café déjà vu, don't", "caf d j vu don t"),
    ("!!! ??? *** ###", ""),
    ("zero​width space 😀 end", "zero width space end"),
    (None, None),
]

LEGACY = [
    ("FREE $500 voucher!!!", "free 500 voucher"),
    ("abcde fghi\n", "abcde fghi "),
    ("\tsee you at noon", " see you at noon"),
    ("Café déjà vu, don't", "caf d j vu don t"),
    ("!!! ??? *** ###", ""),
    (None, None),
]

SPAM_RULE = {
    "spam": 1, "1": 1, "1.0": 1, "10": 1, "-1": 1, "not spam": 1,
    "ham": 0, "0": 0, "Spam": 0, "SPAM": 0, "deceptive": 0, "truthful": 0, "true": 0, "": 0, None: 0,
}


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_default_cleaning(spark):
    got = _apply(spark, [c[0] for c in CLEANING], clean_text)
    assert got == [c[1] for c in CLEANING]


def test_legacy_cleaning_keeps_edge_space(spark):
    got = _apply(spark, [c[0] for c in LEGACY], legacy_clean_text)
    assert got == [c[1] for c in LEGACY]


def test_spam_substring_rule(spark):
    values = list(SPAM_RULE)
    assert _apply(spark, values, binarize_label) == [SPAM_RULE[v] for v in values]


def test_verdicts(spark):
    values = ["spam", " SPAM ", "Phishing", "not spam", "NOT_SPAM", "ham", "unsure", None]
    assert _apply(spark, values, normalize_verdict) == [
        "spam", "spam", "phishing", "not_spam", "not_spam", "ham", "unsure", None
    ]
    assert _apply(spark, values, verdict_label) == [1, 1, 1, 0, 0, 0, None, None]


def test_contribution_labels(spark):
    values = ["spam", "SPAM", " Ham ", "1", "0", "phish", "not spam", "maybe", None]
    assert _apply(spark, values, contribution_label) == [1, 1, 0, 1, 0, 1, 0, None, None]


def test_sender_domain(spark):
    values = ["a@b.example", "X@Mail.Example ", "+99123", None, "a@b@c.test"]
    assert _apply(spark, values, sender_domain) == ["b.example", "mail.example", None, None, "c.test"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_case_blind(spark, texts):
    once = _apply(spark, texts, clean_text)
    twice = _apply(spark, once, clean_text)
    upper = _apply(spark, [t.upper() for t in texts], clean_text)
    assert once == twice
    for value in once:
        assert value == "" or (value == value.strip() and "  " not in value)
        assert all(ch.isascii() and (ch.islower() or ch.isdigit() or ch == " ") for ch in value)
    # Upper-casing may turn a non-ASCII letter into an ASCII one (e.g. 'ı' -> 'I'),
    # so compare only texts that are ASCII to begin with.
    for t, a, b in zip(texts, once, upper):
        if t.isascii():
            assert a == b


@pytest.mark.parametrize("value", ["abc", "a" * 30_000 + "!" + "b" * 10])
def test_long_texts_are_cleaned_whole(spark, value):
    assert _apply(spark, [value], clean_text) == [value.replace("!", " ").lower()]


def test_utc_calendar_ignores_session_time_zone(spark):
    import datetime as dt

    from textsieve.functions.time import utc_date, utc_month_start, utc_next_monday, utc_week_start

    utc = dt.timezone.utc
    stamps = [
        dt.datetime(2026, 3, 1, 23, 30, tzinfo=utc),  # Sunday late evening UTC
        dt.datetime(2026, 3, 2, 0, 0, tzinfo=utc),  # Monday 00:00 UTC exactly
        dt.datetime(2026, 1, 31, 23, 59, 59, tzinfo=utc),
    ]
    want = [
        (dt.date(2026, 3, 1), dt.date(2026, 2, 23), dt.date(2026, 3, 1), dt.date(2026, 3, 2)),
        (dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 1), dt.date(2026, 3, 9)),
        (dt.date(2026, 1, 31), dt.date(2026, 1, 26), dt.date(2026, 1, 1), dt.date(2026, 2, 2)),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
            got = [tuple(r) for r in df.select(utc_date("ts"), utc_week_start("ts"), utc_month_start("ts"), utc_next_monday("ts")).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
