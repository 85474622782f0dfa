"""Streams that follow promotions and lasting changes, also over restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textsieve.plans import inbound
from textsieve.streaming import live
from textsieve.streaming.common import run_available


def test_alarms_equal_a_plain_loop_and_are_corrected_by_late_mail(spark, tmp_path):
    source, root = data_dir("sf0.01"), str(tmp_path)
    for name in ("mail_archive", "opinion_reviews", "sms_messages", "labelled_mails", "filter_bodies"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    # Three made-up domains hold all mail, and one sends only what is predicted as spam later on.
    messages = spark.read.parquet(f"{source}/inbound_messages.parquet")
    spam = inbound.inbound_scores(spark, source).select("message_id", "prediction")
    domain = F.when((F.col("message_id") % 3 == 0) | (F.col("prediction") == 1), "a.test").otherwise(F.concat(F.col("message_id") % 3, F.lit(".test")))
    messages = messages.join(spam, "message_id").withColumn("sender", F.concat(F.lit("x@"), domain)).drop("prediction").checkpoint()
    messages.where("message_id % 5 > 0").write.parquet(f"{root}/inbound_messages.parquet")
    live.stream_drift_alarms(spark, root)
    messages.where("message_id % 5 = 0").write.mode("append").parquet(f"{root}/inbound_messages.parquet")
    found = {r["domain"]: r for r in live.stream_drift_alarms(spark, root).collect()}

    by_domain = {}
    for r in inbound.inbound_scores(spark, root).orderBy("received_at", "message_id").collect():
        by_domain.setdefault(r["sender"][2:], []).append((r["received_at"], r["prediction"]))
    assert set(found) == set(by_domain)
    listed = []
    for name, rows in by_domain.items():
        first, share, up, down, alarms = [], None, None, None, []
        for at, x in rows:
            if share is None:
                first.append(x)
                if len(first) == 50:
                    share, up, down = (sum(first) + 1) / 52, 0.0, 0.0
                continue
            up, down = max(0.0, up + x - share - 0.2), max(0.0, down + share - x - 0.2)
            if up > 8 or down > 8:
                alarms.append((name, at, "up" if up > 8 else "down"))
                first, share, up, down = [], None, None, None
        got = found[name]
        assert (got["messages"], got["alarms"], got["last_alarm_at"]) == (len(rows), len(alarms), alarms[-1][1] if alarms else None)
        assert (got["usual_share"], got["up"], got["down"]) == (share, up, down)
        listed += alarms
    assert sorted(map(tuple, live.drift_alarms_table(spark, root).read().collect())) == sorted(listed)


@pytest.fixture
def traffic(tmp_path):
    """Made-up traffic: three senders with steady shares of spam, and one whose share rises after day 60."""
    dice = random.Random(2)
    shares = {"steady": lambda day: 0.1, "half": lambda day: 0.5, "never": lambda day: 0.0, "hijacked": lambda day: 0.1 if day < 60 else 0.6}
    return [(who, day, dice.random() < share(day)) for day in range(120) for who, share in shares.items() for _ in range(20)]


def test_a_lasting_shift_is_reported_once(spark, tmp_path, traffic):
    schema = "watched string, day int, hit boolean"

    def run(days):
        rows = spark.createDataFrame([r for r in traffic if r[1] in days], schema)
        at = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("day") * 86_400 + 3_600)
        rows.select("watched", at.alias("at"), "hit").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("watched string, at timestamp, hit boolean").parquet(str(tmp_path / "in"))
        query = (
            live.find_shifts(stream)
            .writeStream.format("parquet")
            .option("checkpointLocation", str(tmp_path / "state"))
            .option("path", str(tmp_path / "out"))
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)
        return spark.read.schema(live.SHIFTS).parquet(str(tmp_path / "out")).collect()

    assert run(range(50)) == []
    run(range(50, 63))
    run(range(63, 90))
    (shift,) = run(range(90, 120))
    assert shift["watched"] == "hijacked"
    assert 57 <= (shift["changed_at"] - dt.datetime(2026, 1, 1)).days <= 61
    assert shift["share_before"] == pytest.approx(0.1, abs=0.05) and shift["share_after"] > 0.4
