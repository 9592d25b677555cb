"""Ingest of message files straight from a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.operators import ingest
from mailflow.sources.folder import stream_message_files
from mailflow.storage import publish_once
from mailflow.streaming.jobs import batch_folder, start_query

FILE_MESSAGES_SCHEMA = (
    "source_path string, created_at timestamp, local_date date, sender string, recipients array<string>, "
    "subject string, is_original boolean, label string, landed_at timestamp, batch_id bigint"
)
FILE_REJECTS_SCHEMA = "source_path string, reason string, landed_at timestamp, batch_id bigint"


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    messages_table: str,
    rejects_table: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Parse the files of ``folder``, and those that land later, into a messages table and a rejects table.

    Every file gives exactly one row in one of them, also if it is empty. The
    list of files found is kept in ``checkpoint`` as well. With
    ``available_now``, a run after a stop in the middle of a batch finishes
    that batch only; the next run takes what has landed since.
    """
    files = stream_message_files(spark, folder, f"{checkpoint}/found")
    parsed = ingest.parse_files(files, passthrough=["landed_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        messages = ingest.accepted(batch).select(*ingest.MESSAGE_COLUMNS, "landed_at")
        publish_once(messages, batch_folder(messages_table, batch_id))
        publish_once(ingest.rejected(batch).select("source_path", "reason", "landed_at"), batch_folder(rejects_table, batch_id))
        batch.unpersist()

    return start_query(parsed, write, checkpoint, available_now, processing_time)


def ingested_files(spark: SparkSession, messages_table: str, rejects_table: str) -> DataFrame:
    """What became of every file: ``file_path, reason, created_at, sender, subject, recipient_count``."""
    messages = spark.read.schema(FILE_MESSAGES_SCHEMA).parquet(messages_table)
    rejects = spark.read.schema(FILE_REJECTS_SCHEMA).parquet(rejects_table)
    accepted = messages.select(
        F.col("source_path").alias("file_path"), F.lit(None).cast("string").alias("reason"), "created_at", "sender", "subject", F.size("recipients").alias("recipient_count")
    )
    return accepted.unionByName(rejects.select(F.col("source_path").alias("file_path"), "reason"), allowMissingColumns=True)
