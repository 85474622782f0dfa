"""Streaming jobs that follow changes: of the model in use, and of the traffic.

* ``stream_score_active_model`` looks up the active model for every micro-batch,
  so a promotion takes effect without a restart.
* ``stream_drift_alarms`` follows each sender domain's predicted spam message by
  message, and corrects its alarms when late mail changes them.
* ``stream_spam_shifts`` watches each sender domain's share of predicted spam
  and reports when it changes for good, each time once and with little state.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from textsieve.functions import message_text, sender_domain
from textsieve.operators.model import load_model, score
from textsieve.plans.retraining import active_model_table, promote_retrained_model
from textsieve.plans.training import standard_model
from textsieve.session import ensure_checkpoint_dir, path_exists, workspace
from textsieve.sources.catalog import VersionedTable
from textsieve.streaming.common import processing_trigger, read_table_stream, run_available, stream_dirs

ACTIVE_SCORES = "message_id bigint, received_at timestamp, margin double, spam_probability double, prediction int, model string"
SHIFTS = "watched string, changed_at timestamp, messages bigint, share_before double, share_after double"

PROMOTED_AT = "2026-04-01 00:00:00"

# Messages that set a domain's usual share, how far from it a message may lie, and the sum that raises an alarm.
LEARNED, ALLOWANCE, ALARM = 50, 0.2, 8.0

LEARNED_MESSAGES = 200  # that tell the usual share
ODDS_RATIO = 3.0  # the change looked for, up or down
EVIDENCE = math.log(1e6)  # a steady share passes this about once in a million days
NOTHING_KNOWN = (0, 0, *(0.0, 0, 0, 0) * 2)
DAY = 86_400
FORGET_DAYS = 60  # without a message, after which a share is learned anew


def stream_score_active_model(spark: SparkSession, root: str, promoted_at: str = PROMOTED_AT, every: str | None = None) -> DataFrame:
    """Score inbound messages as they arrive with the model that was in force when they were received.

    From ``promoted_at`` (UTC) on that is the model recorded as active, before it
    the deployed one. Every micro-batch looks up the record, so a promotion or a
    rollback takes effect without a restart; without a record, a candidate is
    trained and compared first. A micro-batch that is repeated after a failure
    replaces its rows. Ends once the files present are read; with ``every``, such
    as ``'1 minute'``, it goes on until the query is stopped.
    """
    checkpoint, sink = stream_dirs(spark, root, "stream_score_active_model")
    decisions = active_model_table(spark, root)
    if not decisions.exists():
        promote_retrained_model(spark, root)
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "message_id", "received_at", message_text("subject", "body").alias("text")
    )
    loaded: dict = {}  # models in use, by their paths

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        recorded = decisions.read().collect()
        deployed = next(r for r in recorded if r["model"] == "deployed")
        active = next(r for r in recorded if r["active"])
        for path in loaded.keys() - {deployed["model_path"], active["model_path"]}:
            del loaded[path]
        before = F.col("received_at") < F.lit(promoted_at + " UTC").cast("timestamp")
        parts = []
        for choice, received in ((deployed, before), (active, ~before)):
            path = choice["model_path"]
            if path not in loaded:
                loaded[path] = load_model(path)
            scored = score(loaded[path], batch.where(received), keep=["message_id", "received_at"])
            parts.append(scored.withColumn("model", F.lit(choice["model"])))
        parts[0].union(parts[1]).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(score_batch)
        .queryName("stream_score_active_model")
        .trigger(**processing_trigger(every))
        .start()
    )
    run_available(query)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], ACTIVE_SCORES)
    return spark.read.schema(ACTIVE_SCORES).parquet(sink).select("message_id", "received_at", "model", "margin", "spam_probability", "prediction")


def follow_shares(messages: DataFrame) -> DataFrame:
    """Per domain of ``(domain, received_at, message_id, spam)``: its messages, its alarms, and the sums at the end.

    A domain's first 50 messages set its usual share of spam. After them two sums
    gather by how much each message lies above or below that share, less an
    allowance. A sum over 8 raises an alarm, and the domain starts afresh. Each
    domain is read in order of arrival, without holding more than the sums.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        domain, known = None, None
        for batch in batches:
            finished = []
            for name, at, spam in zip(*(batch.column(c).to_pylist() for c in ("domain", "at", "spam"))):
                if name != domain:
                    finished += [known] if known else []
                    domain = name
                    known = {"domain": name, "messages": 0, "alarms": [], "usual_share": None, "up": None, "down": None}
                    learned = learned_spam = 0
                known["messages"] += 1
                if known["usual_share"] is None:
                    learned, learned_spam = learned + 1, learned_spam + spam
                    if learned == LEARNED:
                        known |= {"usual_share": (learned_spam + 1) / (LEARNED + 2), "up": 0.0, "down": 0.0}
                    continue
                known["up"] = max(0.0, known["up"] + spam - known["usual_share"] - ALLOWANCE)
                known["down"] = max(0.0, known["down"] + known["usual_share"] - spam - ALLOWANCE)
                if max(known["up"], known["down"]) > ALARM:
                    known["alarms"].append({"at": at, "direction": "up" if known["up"] > ALARM else "down"})
                    known |= {"usual_share": None, "up": None, "down": None}
                    learned = learned_spam = 0
            if finished:
                yield pa.RecordBatch.from_pylist(finished, schema)
        if known:
            yield pa.RecordBatch.from_pylist([known], schema)

    alarm = pa.list_(pa.struct([("at", pa.int64()), ("direction", pa.string())]))
    sums = [(name, pa.float64()) for name in ("usual_share", "up", "down")]
    schema = pa.schema([("domain", pa.string()), ("messages", pa.int64()), ("alarms", alarm), *sums])
    ordered = messages.select("domain", F.unix_micros("received_at").alias("at"), "message_id", F.col("spam").cast("int").alias("spam"))
    return ordered.repartition("domain").sortWithinPartitions("domain", "at", "message_id").mapInArrow(
        follow, "domain string, messages bigint, alarms array<struct<at: bigint, direction: string>>, usual_share double, up double, down double"
    )


def drift_alarms_table(spark: SparkSession, root: str) -> VersionedTable:
    """Every alarm with its domain, time and direction, as corrected by the latest mail."""
    return VersionedTable(spark, f"{workspace(spark, root)}/tables/drift_alarms")


def stream_drift_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Sender domains with the alarms that a shift in their share of predicted spam has raised.

    A stream keeps each message's earliest delivery and logs every change of it.
    The domains are followed over that log, so mail that is read late is put where
    it belongs, and alarms that it changes are corrected.
    """
    checkpoint, sink = stream_dirs(spark, root, "stream_drift_alarms")
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "message_id", "received_at", sender_domain("sender").alias("domain"), message_text("subject", "body").alias("text")
    )
    scored = score(standard_model(spark, root), rows, keep=["message_id", "received_at", "domain"])
    earliest = F.min(F.struct("received_at", "domain", "prediction")).alias("first")

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        scored.groupBy("message_id")
        .agg(earliest)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log_changes)
        .queryName("stream_drift_alarms")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    changes = "message_id bigint, first struct<received_at: timestamp, domain: string, prediction: int>"
    logged = spark.read.schema(changes).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], changes)
    messages = logged.groupBy("message_id").agg(F.min("first").alias("first")).where("first.domain is not null")
    ensure_checkpoint_dir(spark)
    followed = follow_shares(messages.select("first.*", "message_id", (F.col("first.prediction") == 1).alias("spam"))).checkpoint()
    alarms = followed.select("domain", F.inline("alarms"))
    drift_alarms_table(spark, root).commit(alarms.select("domain", F.timestamp_micros("at").alias("alarm_at"), "direction"))
    last = F.timestamp_micros(F.try_element_at("alarms", F.lit(-1))["at"])
    return followed.select(
        "domain", "messages", F.size("alarms").cast("bigint").alias("alarms"), last.alias("last_alarm_at"), "usual_share", "up", "down"
    )


def _weigh(known: list, start: int, messages: int, hits: int) -> tuple | None:
    """Add one window to what is known of a share; the change, if the evidence now suffices.

    ``known``: messages and hits the usual share was learned from, then for a rise
    and a fall the evidence, the messages and hits since it began, and when.
    """
    learned, learned_hits = known[:2]
    if learned < LEARNED_MESSAGES:
        known[:2] = learned + messages, learned_hits + hits
        return None
    share = (learned_hits + 1) / (learned + 2)
    for side, ratio in ((2, ODDS_RATIO), (6, 1 / ODDS_RATIO)):
        evidence, since, since_hits, begun = known[side : side + 4]
        changed = ratio * share / (1 - share + ratio * share)
        evidence += hits * math.log(changed / share) + (messages - hits) * math.log((1 - changed) / (1 - share))
        if evidence > EVIDENCE:
            since, since_hits = since + messages, since_hits + hits
            known[:] = [since, since_hits, *NOTHING_KNOWN[2:]]
            return begun or start, since, share, since_hits / since
        known[side : side + 4] = (evidence, since + messages, since_hits + hits, begun or start) if evidence > 0 else NOTHING_KNOWN[2:6]
    return None


def find_shifts(rows: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Lasting changes in how often ``hit`` is true, for each ``watched`` value of a stream ``(watched, at, hit)``.

    Hits are counted by UTC day. A timer closes a day once ``lateness`` has
    passed; rows that come later still are ignored. The usual share is learned
    from a value's first messages. After that, two running sums hold the evidence
    that the odds have risen or fallen threefold; they never fall below 0, so old
    steady days don't hide a change. Enough evidence gives one row, and the new
    share is learned as the usual one. ``changed_at`` is the day from which the
    evidence grew.
    """

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, days = json.loads(state.get[0]) if state.exists else (list(NOTHING_KNOWN), [])
        waiting = {day: (n, h) for day, n, h in days}
        if state.hasTimedOut and not waiting:
            state.remove()
            return
        for rows in frames:
            for day, hit in rows.groupby(rows["at"].astype("datetime64[s]").astype("int64") // DAY)["hit"]:
                n, h = waiting.get(day, (0, 0))
                waiting[int(day)] = n + len(hit), h + int(hit.sum())
        # A day's timer has fired, or others' rows have moved the time on.
        watermark, found = state.getCurrentWatermarkMs(), []
        for day in sorted(waiting):
            if (day + 1) * DAY * 1000 <= watermark and (change := _weigh(known, day, *waiting.pop(day))):
                found.append((key[0], pd.Timestamp(change[0] * DAY, unit="s"), *change[1:]))
        state.update((json.dumps((known, [(day, n, h) for day, (n, h) in waiting.items()])),))
        state.setTimeoutTimestamp((min(waiting) + 1) * DAY * 1000 if waiting else watermark + FORGET_DAYS * DAY * 1000)
        if found:
            yield pd.DataFrame(found, columns=["watched", "changed_at", "messages", "share_before", "share_after"])

    watched = rows.select("watched", "at", "hit").withWatermark("at", lateness).groupBy("watched")
    return watched.applyInPandasWithState(follow, SHIFTS, "known string", "append", GroupStateTimeout.EventTimeTimeout)


def stream_spam_shifts(spark: SparkSession, root: str, every: str | None = None) -> DataFrame:
    """Sender domains whose share of predicted spam has changed for good, each change reported once.

    A changed share means a hijacked or cleaned-up sender, or a model that no
    longer fits. Restarts go on from the saved state.
    """
    checkpoint, sink = stream_dirs(spark, root, "stream_spam_shifts")
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "received_at", sender_domain("sender").alias("watched"), message_text("subject", "body").alias("text")
    )
    scored = score(standard_model(spark, root), rows, keep=["received_at", "watched"])
    hits = scored.select("watched", F.col("received_at").alias("at"), (F.col("prediction") == 1).alias("hit"))
    query = (
        find_shifts(hits.where("watched is not null"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .queryName("stream_spam_shifts")
        .trigger(**processing_trigger(every))
        .start()
    )
    run_available(query)
    return spark.read.schema(SHIFTS).parquet(sink)
