"""Jobs over the live feed (``mail_feed``).

Each job runs the live Structured Streaming queries of
:mod:`mailflow.streaming` over the feed as a bounded run (``availableNow``)
and returns the tables those queries wrote. Their working folders lie below
the session's shared checkpoint folder. No result but that of
:func:`ingestion_time_reply_pairs` depends on how deliveries are grouped into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailflow.operators import ingest, replies
from mailflow.plans.archive import messages
from mailflow.plans.tables import feed, table_path
from mailflow.session import shared_dir
from mailflow.streaming import contacts, jobs, lateness, overdue
from mailflow.streaming.feed import (
    MESSAGES_TABLE_SCHEMA,
    REJECTS_TABLE_SCHEMA,
    first_deliveries,
    parse_feed,
)

DELAY_S = 60
WAIT_H = 24

STREAM_MESSAGE_COLUMNS = (*ingest.MESSAGE_COLUMNS, "arrived_at")


def _ingest_run(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """Run the live ingest over the whole feed once; return its working folder."""
    run = shared_dir(spark, purpose)
    query = jobs.start_ingest(
        spark,
        table_path(tables_dir, "mail_feed"),
        f"{run}/messages",
        f"{run}/rejects",
        f"{run}/checkpoints/ingest",
        available_now=True,
        clock_table=f"{run}/clock",
    )
    query.awaitTermination()
    return run


def stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages ingested live from the feed, with the arrival of their first delivery."""
    run = _ingest_run(spark, tables_dir, "stream-messages")
    return spark.read.schema(MESSAGES_TABLE_SCHEMA).parquet(f"{run}/messages").select(*STREAM_MESSAGE_COLUMNS)


def stream_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files quarantined live, with their reason and arrival."""
    run = _ingest_run(spark, tables_dir, "stream-rejects")
    return spark.read.schema(REJECTS_TABLE_SCHEMA).parquet(f"{run}/rejects").select("source_path", "reason", "arrived_at")


def _live_counts(spark: SparkSession, tables_dir: str, kinds: tuple[str, ...]) -> tuple[str, dict[str, str]]:
    run = _ingest_run(spark, tables_dir, "stream-counts")
    updates = {}
    for kind in kinds:
        updates[kind] = f"{run}/updates/{kind}"
        query = jobs.start_counts(
            spark, f"{run}/messages", kind, updates[kind], f"{run}/checkpoints/{kind}", available_now=True
        )
        query.awaitTermination()
    return run, updates


def _stream_counts(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    run, _ = _live_counts(spark, tables_dir, (kind,))
    return jobs.current_counts(spark, f"{run}/checkpoints/{kind}")


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live messages received per person per day, after the whole feed."""
    return _stream_counts(spark, tables_dir, "daily")


def stream_direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live direct messages per recipient, after the whole feed."""
    return _stream_counts(spark, tables_dir, "direct")


def stream_broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live broadcasts per sender, after the whole feed."""
    return _stream_counts(spark, tables_dir, "broadcast")


def stream_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live report of the three counting streams: a line per count update."""
    _, updates = _live_counts(spark, tables_dir, jobs.COUNT_KINDS)
    return jobs.count_update_lines(spark, updates)


# --- lateness, replies and alerts ---------------------------------------------


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted first deliveries of the feed (batch), with ``arrived_at`` and ``feed_seq``."""
    firsts = first_deliveries(parse_feed(feed(spark, tables_dir)))
    return ingest.accepted(firsts).select(*ingest.MESSAGE_COLUMNS, "arrived_at", "feed_seq")


def _lateness_run(spark: SparkSession, tables_dir: str, purpose: str, delay_s: int) -> str:
    """Run the live ingest and lateness queries over the whole feed once; return their working folder."""
    run = _ingest_run(spark, tables_dir, purpose)
    lateness.start_lateness(
        spark, f"{run}/messages", f"{run}/marked", f"{run}/report", f"{run}/checkpoints/lateness", delay_s, available_now=True
    ).awaitTermination()
    return run


def late_messages(spark: SparkSession, tables_dir: str, delay_s: int = DELAY_S) -> DataFrame:
    """Feed messages sent before the watermark in force when they arrived."""
    run = _lateness_run(spark, tables_dir, "late-messages", delay_s)
    return lateness.read_marked(spark, f"{run}/marked").where("is_late").select("source_path", "feed_seq", "created_at", "watermark")


def stream_watermark_drops(spark: SparkSession, tables_dir: str, delay_s: int = DELAY_S) -> DataFrame:
    """Per arrival day, the messages lost to lateness if each day is one micro-batch, and if each message is."""
    run = _lateness_run(spark, tables_dir, "watermark-drops", delay_s)
    return lateness.lateness_report(spark, f"{run}/report")


def _pairs_run(spark: SparkSession, tables_dir: str, purpose: str, window_s: int, delay_s: int) -> str:
    run = _lateness_run(spark, tables_dir, purpose, delay_s)
    jobs.start_reply_pairs(
        spark, f"{run}/marked", f"{run}/pairs", f"{run}/checkpoints/pairs", window_s, delay_s, available_now=True, on_time_only=True
    ).awaitTermination()
    return run


def stream_reply_pairs(
    spark: SparkSession, tables_dir: str, window_s: int = replies.WINDOW_S, delay_s: int = DELAY_S
) -> DataFrame:
    """Reply pairs within send-time windows among feed messages that were not late."""
    run = _pairs_run(spark, tables_dir, "reply-pairs", window_s, delay_s)
    return spark.read.schema(jobs.PAIRS_TABLE_SCHEMA).parquet(f"{run}/pairs").drop("batch_id")


def stream_fastest_responses(
    spark: SparkSession, tables_dir: str, window_s: int = replies.WINDOW_S, delay_s: int = DELAY_S
) -> DataFrame:
    """Fastest reply per subject over the pairs of :func:`stream_reply_pairs`."""
    run = _pairs_run(spark, tables_dir, "fastest-responses", window_s, delay_s)
    jobs.start_fastest_responses(
        spark, f"{run}/pairs", f"{run}/fastest", f"{run}/checkpoints/fastest", available_now=True
    ).awaitTermination()
    return jobs.current_fastest(spark, f"{run}/fastest")


def stream_overdue_replies(spark: SparkSession, tables_dir: str, wait_h: int = WAIT_H) -> DataFrame:
    """Direct mail that went ``wait_h`` hours without an answer."""
    run = _ingest_run(spark, tables_dir, "overdue-replies")
    overdue.start_overdue_alerts(
        spark, f"{run}/messages", f"{run}/clock", f"{run}/alerts", f"{run}/checkpoints/alerts", wait_h * 3600, available_now=True
    ).awaitTermination()
    return overdue.read_alerts(spark, f"{run}/alerts")


def stream_first_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live mail between people who had never exchanged mail, with the archive as memory."""
    run = _ingest_run(spark, tables_dir, "first-contacts")
    contacts.past_contacts(messages(spark, tables_dir, "sender", "recipients", "created_at")).write.parquet(f"{run}/contacts")
    contacts.start_first_contact_alerts(
        spark, f"{run}/messages", f"{run}/contacts", f"{run}/alerts", f"{run}/checkpoints/alerts", available_now=True
    ).awaitTermination()
    return contacts.read_alerts(spark, f"{run}/alerts")


def ingestion_time_reply_pairs(spark: SparkSession, tables_dir: str, window_s: int = replies.WINDOW_S) -> DataFrame:
    """Reply matching on ingestion-time windows, run live over the feed.

    Ingest stamps each message with the time of its micro-batch; originals and
    replies pair only inside one tumbling window of that clock, so the result
    depends on when and how fast the feed is read.
    """
    run = _ingest_run(spark, tables_dir, "ingestion-time-pairs")
    jobs.start_reply_pairs(
        spark,
        f"{run}/messages",
        f"{run}/pairs",
        f"{run}/checkpoints/pairs",
        window_s=window_s,
        delay_s=window_s,
        available_now=True,
        time_col="ingested_at",
    ).awaitTermination()
    return spark.read.schema(jobs.PAIRS_TABLE_SCHEMA).parquet(f"{run}/pairs").drop("batch_id")
