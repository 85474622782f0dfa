"""The streaming jobs.

* ``score_stream``: stateless scoring of every delivered row into an append-only sink.
* ``stream_dedup_deliveries``: each message id passes once; the seen ids are
  streaming state, so a late repeat is dropped however late it arrives.
* ``stream_report_counts``: each report id is logged once, replays dropped by
  streaming state; the log gives the counts per UTC day and verdict.
* ``stream_model_mistakes``: scores and reports are logged side by side; joined,
  they give the reports that contradict the model.
* ``stream_spam_rate_windows``: the earliest delivery per message id is kept
  as streaming state (an update-mode minimum); every change is logged per
  micro-batch and rolled up into hourly windows of that earliest arrival.
* ``stream_ingest_contributions``: each micro-batch of contributions is
  merged into the contributed texts and its unusable rows quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textsieve.functions import message_text, normalize_verdict, verdict_label
from textsieve.functions.time import utc_date
from textsieve.operators.model import score
from textsieve.plans import contributions as contrib
from textsieve.plans.training import standard_model
from textsieve.session import path_exists
from textsieve.plans.corpus import CATALOG_DB, build_clean_corpus, corpus_table
from textsieve.sources.catalog import register_table
from textsieve.streaming.common import processing_trigger, read_table_stream, run_available, stream_dirs

SCORE_COLUMNS = ("message_id", "received_at", "margin", "spam_probability", "prediction")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _start_scoring(spark: SparkSession, root: str, job: str, every: str | None) -> tuple[StreamingQuery, DataFrameReader]:
    """Append the scores of every delivered message to the sink of ``job``; also returns a reader with the sink's columns."""
    checkpoint, sink = stream_dirs(spark, root, job)
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "message_id", "received_at", message_text("subject", "body").alias("text")
    )
    scored = score(standard_model(spark, root), rows, keep=["message_id", "received_at"])
    return _start_log(scored, checkpoint, sink, job, every)


def _start_report_log(spark: SparkSession, root: str, job: str, every: str | None) -> tuple[StreamingQuery, DataFrameReader]:
    """Append every report id once to the sink of ``job``; also returns a reader with the sink's columns."""
    checkpoint, sink = stream_dirs(spark, root, job)
    reports = (
        read_table_stream(spark, root, "user_reports")
        .select("report_id", "message_id", "reported_at", normalize_verdict("verdict").alias("verdict"))
        .dropDuplicates(["report_id"])
    )
    return _start_log(reports, checkpoint, sink, job, every)


def _start_log(rows: DataFrame, checkpoint: str, sink: str, job: str, every: str | None) -> tuple[StreamingQuery, DataFrameReader]:
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .queryName(job.replace("/", "_"))
        .trigger(**processing_trigger(every))
        .start()
    )
    return query, rows.sparkSession.read.schema(rows.schema)


def score_stream(spark: SparkSession, root: str, every: str | None = None) -> DataFrame:
    """Score inbound rows as they arrive, appending one prediction per delivered row to a sink.

    Ends once the files present are read. With ``every``, such as ``'1 minute'``, it
    looks for new files at that interval until the query is stopped.
    """
    query, scored = _start_scoring(spark, root, "score_stream", every)
    run_available(query)
    sink = stream_dirs(spark, root, "score_stream")[1]
    scored = scored.parquet(sink)
    register_table(spark, CATALOG_DB, "inbound_stream_predictions", sink, _columns(scored))
    return scored.select(*SCORE_COLUMNS)


def stream_model_mistakes(spark: SparkSession, root: str, every: str | None = None) -> DataFrame:
    """Every usable report that contradicts the model's prediction for its message.

    Scores and reports are logged by two streams that run side by side, each
    exactly once, so a report may come before its message. The result joins the
    logs as they are when both streams have ended, or been stopped if ``every``
    keeps them running; ``model_mistakes`` reads it at any time in between.
    """
    queries = [
        _start_scoring(spark, root, "model_mistakes/scores", every)[0],
        _start_report_log(spark, root, "model_mistakes/reports", every)[0],
    ]
    run_available(*queries)
    return model_mistakes(spark, root)


def model_mistakes(spark: SparkSession, root: str) -> DataFrame:
    """The contradicting reports among all that ``stream_model_mistakes`` has logged so far."""
    scores, reports = (spark.read.parquet(stream_dirs(spark, root, f"model_mistakes/{log}")[1]) for log in ("scores", "reports"))
    earliest = F.min(F.struct("received_at", "margin", "prediction", "spam_probability"))
    first = scores.groupBy("message_id").agg(earliest.alias("_f")).select("message_id", "_f.*")
    usable = reports.withColumn("label", verdict_label("verdict").cast("int")).where(F.col("label").isNotNull())
    delay = (F.unix_micros("reported_at") - F.unix_micros("received_at")) / F.lit(1e6)
    return usable.join(first, "message_id").where(F.col("label") != F.col("prediction")).select(
        "report_id", "message_id", "reported_at", "label", "prediction", "spam_probability", delay.alias("delay_seconds")
    )


def stream_dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Pass each message id downstream once; the seen ids live in the checkpointed state."""
    checkpoint, sink = stream_dirs(spark, root, "stream_dedup_deliveries")
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "message_id", "received_at", "sender", "subject", "body", "channel"
    )
    query = (
        rows.dropDuplicates(["message_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .queryName("stream_dedup_deliveries")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    register_table(spark, CATALOG_DB, "inbound_first_deliveries", sink, _columns(rows))
    return spark.read.schema(rows.schema).parquet(sink)


def stream_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily report and message counts per normalised verdict, replayed reports counted once.

    One stream drops replayed report ids by its checkpointed state and logs the
    other reports' ids, time and verdict; both counts come from that log, so they
    always cover the same reports.
    """
    query, reports = _start_report_log(spark, root, "report_log", None)
    run_available(query)
    logged = reports.parquet(stream_dirs(spark, root, "report_log")[1])
    return logged.groupBy(utc_date("reported_at").alias("day"), "verdict").agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"), F.count_distinct("message_id").cast("bigint").alias("messages")
    )


def stream_spam_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly message and predicted-spam counts by earliest arrival of each message id."""
    checkpoint, sink = stream_dirs(spark, root, "stream_spam_rate_windows")
    model = standard_model(spark, root)
    rows = read_table_stream(spark, root, "inbound_messages").select(
        "message_id", "received_at", message_text("subject", "body").alias("text")
    )
    # Scores are computed per delivery so the per-id state holds only the earliest arrival's scores.
    scored = score(model, rows, keep=["message_id", "received_at"])
    earliest = scored.groupBy("message_id").agg(
        F.min(F.struct("received_at", "spam_probability", "prediction")).alias("_e")
    ).select(
        "message_id",
        F.col("_e.received_at").alias("received_at"),
        F.col("_e.spam_probability").alias("spam_probability"),
        F.col("_e.prediction").alias("prediction"),
    )

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        earliest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log_changes)
        .queryName("stream_spam_rate_windows")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "window_start timestamp, messages bigint, predicted_spam bigint, mean_probability double")
    changes = spark.read.parquet(sink)
    per_message = changes.groupBy("message_id").agg(
        F.min(F.struct("received_at", "spam_probability", "prediction")).alias("_m")
    )
    return per_message.groupBy(F.window("_m.received_at", "1 hour")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("_m.prediction") == 1).cast("bigint").alias("predicted_spam"),
        F.avg("_m.spam_probability").alias("mean_probability"),
    )


def stream_ingest_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Merge each micro-batch of approved contributions into the corpus table; quarantine the rest."""
    checkpoint, _ = stream_dirs(spark, root, "stream_ingest_contributions")
    if not corpus_table(spark, root).exists():
        build_clean_corpus(spark, root)
    samples = read_table_stream(spark, root, "contributed_samples")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        classified = contrib.classify_contributions(batch).persist()
        contrib.write_quarantine(spark, root, contrib.quarantined_rows(classified))
        usable = contrib.approved_rows(classified)
        if usable.limit(1).count():
            contrib.merge_contributions(spark, root, usable)
        classified.unpersist()

    query = (
        samples.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch)
        .queryName("stream_ingest_contributions")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return contrib.merged_corpus(spark, root).select(*contrib.MERGED_COLUMNS)
