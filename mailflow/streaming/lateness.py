"""Exact lateness of live messages, carried from one micro-batch to the next.

A message is late when it was sent more than ``delay_s`` before the newest
message that was delivered ahead of it. Spark's own watermark moves once per
micro-batch, so what it drops depends on how many files a batch reads. Here
every batch starts from the newest send time that earlier batches published,
so each message gets the same watermark whatever the batches are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.operators import ingest
from mailflow.operators.running import running_aggregates
from mailflow.storage import folder_exists, publish_once
from mailflow.streaming.jobs import batch_folder, read_messages_stream, start_query

MARKED_COLUMNS = (*ingest.MESSAGE_COLUMNS, "arrived_at", "feed_seq", "watermark", "is_late")

MARKED_TABLE_SCHEMA = (
    "source_path string, created_at timestamp, local_date date, sender string, recipients array<string>, "
    "subject string, is_original boolean, label string, arrived_at timestamp, feed_seq bigint, "
    "watermark timestamp, is_late boolean, batch_id bigint"
)

REPORT_TABLE_SCHEMA = "batch_date date, messages bigint, dropped bigint, late bigint, watermark timestamp, newest timestamp, batch_id bigint"


def with_watermarks(messages: DataFrame, delay_s: int, newest: dt.datetime | None = None) -> DataFrame:
    """Add each message's ``watermark``: the newest earlier send time minus ``delay_s``.

    "Earlier" is delivery order (``arrived_at``, then ``feed_seq``); ``newest``
    is the newest send time before all these messages.  The running maximum is
    computed per slice of the messages and folded over earlier slices, so no
    single task sees them all.
    """
    ran = running_aggregates(
        messages,
        keys=[],
        order=[F.col("arrived_at"), F.col("feed_seq")],
        aggregates=[("newest_before", "max", F.col("created_at"))],
        include_current=False,
    )
    before = F.greatest("newest_before", F.lit(newest).cast("timestamp"))
    return ran.withColumn("watermark", _behind(before, delay_s)).drop("newest_before")


def _behind(time, delay_s: int):
    return F.timestamp_millis(F.unix_millis(time) - F.lit(1000 * delay_s))


def start_lateness(
    spark: SparkSession,
    messages_table: str,
    marked_table: str,
    report_table: str,
    checkpoint: str,
    delay_s: int,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Mark each live message as late or not, and report each day's losses when a micro-batch ends.

    ``marked_table`` gets every message with its watermark. ``report_table``
    gets a row per micro-batch and arrival day in it, which
    :func:`lateness_report` adds up. Both are published once per micro-batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_report(spark, report_table).where(F.col("batch_id") < batch_id)
        newest = earlier.agg(F.max("newest")).first()[0]
        marked = with_watermarks(batch, delay_s, newest)
        is_late = F.coalesce(F.col("created_at") < F.col("watermark"), F.lit(False))
        folder = batch_folder(marked_table, batch_id)
        publish_once(marked.withColumn("is_late", is_late).select(*MARKED_COLUMNS), folder)
        publish_once(_day_report(spark.read.parquet(folder), earlier, delay_s), batch_folder(report_table, batch_id))

    messages = read_messages_stream(spark, messages_table, max_files_per_trigger)
    return start_query(messages, write, checkpoint, available_now, processing_time)


def _day_report(marked: DataFrame, earlier: DataFrame, delay_s: int) -> DataFrame:
    """Per arrival day, the messages and how many were lost if the day were one micro-batch, or each message one."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    dated = marked.withColumn("batch_date", day)
    newest = dated.groupBy("batch_date").agg(F.max("created_at").alias("newest"))
    # One row per day and micro-batch that brought mail of it.
    days = newest.unionByName(earlier.select("batch_date", "newest")).groupBy("batch_date").agg(F.max("newest").alias("so_far"))
    before = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    in_force = days.select("batch_date", _behind(F.max("so_far").over(before), delay_s).alias("in_force"))
    return dated.join(in_force, "batch_date").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("created_at") < F.col("in_force")).alias("dropped"),
        F.count_if("is_late").alias("late"),
        F.first("in_force").alias("watermark"),
        F.max("created_at").alias("newest"),
    )


def read_report(spark: SparkSession, report_table: str) -> DataFrame:
    """The rows that :func:`start_lateness` has reported so far."""
    if not folder_exists(spark, report_table):
        return spark.createDataFrame([], REPORT_TABLE_SCHEMA)
    return spark.read.schema(REPORT_TABLE_SCHEMA).parquet(report_table)


def lateness_report(spark: SparkSession, report_table: str) -> DataFrame:
    """``batch_date, messages, dropped, late, watermark`` per arrival day."""
    return (
        read_report(spark, report_table)
        .groupBy("batch_date")
        .agg(F.sum("messages").alias("messages"), F.sum("dropped").alias("dropped"), F.sum("late").alias("late"), F.max("watermark").alias("watermark"))
    )


def read_marked(spark: SparkSession, marked_table: str) -> DataFrame:
    """The messages that :func:`start_lateness` has marked so far."""
    return spark.read.schema(MARKED_TABLE_SCHEMA).parquet(marked_table)
