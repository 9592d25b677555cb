"""Alerts for live mail between people who never exchanged mail before.

Two mailboxes know each other once one of them has written to the other. The
archive tells who did so in the past, as a stored table of contacts; the
stream's own state tells who did since. Both hold one row for two mailboxes,
whichever wrote, so a busy pair costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.operators.people import mailbox
from mailflow.storage import publish_once
from mailflow.streaming.jobs import batch_folder, read_messages_stream, start_query

ALERTS_TABLE_SCHEMA = "source_path string, sender string, recipient string, arrived_at timestamp, batch_id bigint"

BOTH = ("one", "other")
"""The two mailboxes of a contact, the smaller name first."""


def contacts(messages: DataFrame, *columns: str) -> DataFrame:
    """Each message's writer and readers as mailboxes (``sender, recipient`` and ``BOTH``), with the named columns.

    Mail to oneself and nameless mailboxes make no contact.
    """
    boxes = messages.select(
        *columns, mailbox(F.col("sender")).alias("sender"), F.explode(F.array_distinct(F.transform("recipients", mailbox))).alias("recipient")
    )
    known = boxes.where("sender != recipient and sender != '' and recipient != ''")
    return known.select("*", F.least("sender", "recipient").alias("one"), F.greatest("sender", "recipient").alias("other"))


def past_contacts(messages: DataFrame) -> DataFrame:
    """``BOTH`` and ``first_sent``: when two mailboxes of an archive had their first contact."""
    return contacts(messages, "created_at").groupBy(*BOTH).agg(F.min("created_at").alias("first_sent"))


def live_contacts(messages: DataFrame) -> DataFrame:
    """Per pair of mailboxes with mail in a micro-batch, its first message ever and whether that is new. Write it in ``update`` mode."""
    first = F.min_by(F.struct("source_path", "sender", "recipient", "arrived_at"), F.struct("arrived_at", "feed_seq"))
    seen = (
        contacts(messages, "source_path", "arrived_at", "feed_seq")
        .withColumn("entered", F.current_timestamp())
        .groupBy(*BOTH)
        .agg(first.alias("first"), F.min("entered").alias("first_batch"), F.max("entered").alias("latest_batch"))
    )
    return seen.select(*BOTH, "first.*", (F.col("first_batch") == F.col("latest_batch")).alias("is_new"))


def start_first_contact_alerts(
    spark: SparkSession,
    messages_table: str,
    contacts_table: str,
    alerts_table: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert to ``alerts_table`` for the first live message between two mailboxes without a past contact.

    ``contacts_table`` holds the rows of :func:`past_contacts`. Only contacts
    from before the message arrived count. The alert is published with the
    micro-batch that brings its message, once, also if the batch is repeated.
    """
    known = spark.read.parquet(contacts_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("is_new").join(known, [*BOTH], "left")
        strangers = new.where(F.col("first_sent").isNull() | (F.col("first_sent") >= F.col("arrived_at")))
        publish_once(strangers.select("source_path", "sender", "recipient", "arrived_at"), batch_folder(alerts_table, batch_id))

    stream = live_contacts(read_messages_stream(spark, messages_table, max_files_per_trigger))
    return start_query(stream, write, checkpoint, available_now, processing_time, output_mode="update")


def read_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERTS_TABLE_SCHEMA).parquet(alerts_table).drop("batch_id")
