"""The live jobs: ingest, counts, reply matching and fastest replies.

Every ``start_*`` function starts one streaming query and returns it; pass
``available_now=True`` to process what has landed and stop (a bounded run),
or leave it false to keep running on ``processing_time``.  Each query needs
its own checkpoint folder; restarting with the same folder resumes where the
query stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.operators import ingest, replies, traffic
from mailflow.sources.feed import stream_feed
from mailflow.storage import publish_once
from mailflow.streaming.feed import (
    MESSAGES_TABLE_SCHEMA,
    live_deliveries,
    parse_feed,
)

PAIRS_TABLE_SCHEMA = (
    "sender string, recipient string, subject string, sent_ms bigint, source_path string, "
    "original_path string, delta_ms bigint, window_start timestamp, batch_id bigint"
)

COUNT_KINDS = ("daily", "direct", "broadcast")


def start_query(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` into a per-batch ``sink`` with the given trigger."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.foreachBatch(sink).start()


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def publish_to(table: str) -> Callable[[DataFrame, int], None]:
    """A sink that adds every micro-batch to ``table`` once, also if the query repeats a batch after a stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch, batch_folder(table, batch_id))

    return write


# --- ingest -----------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    feed_path: str,
    messages_table: str,
    rejects_table: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    clock_table: str | None = None,
) -> StreamingQuery:
    """Parse feed files as they land into a messages table and a rejects table.

    Only the first delivery of a path counts.  Each micro-batch is published
    once as its own ``batch_id=<n>`` folder of both tables, so the tables, and
    streams that read them, hold every accepted or rejected first delivery
    exactly once, wherever the query was stopped.

    Messages carry ``ingested_at``, the time of their micro-batch.  With
    ``clock_table``, the newest arrival of each micro-batch, repeated and
    rejected files included, is published there after its messages.
    """
    deliveries = live_deliveries(parse_feed(stream_feed(spark, feed_path, max_files_per_trigger)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.sortWithinPartitions("arrived_at", "feed_seq").persist()
        firsts = batch.where("is_new")
        messages = ingest.accepted(firsts).select(*ingest.MESSAGE_COLUMNS, "arrived_at", "feed_seq", "ingested_at")
        publish_once(messages, batch_folder(messages_table, batch_id))
        rejects = ingest.rejected(firsts).select("source_path", "reason", "arrived_at", "feed_seq")
        publish_once(rejects, batch_folder(rejects_table, batch_id))
        if clock_table:
            publish_once(batch.agg(F.max("latest_arrival").alias("arrived_at")), batch_folder(clock_table, batch_id))
        batch.unpersist()

    return start_query(deliveries, write, checkpoint, available_now, processing_time, output_mode="update")


def read_messages_stream(
    spark: SparkSession, messages_table: str, max_files_per_trigger: int | None = None, more_columns: str | None = None
) -> DataFrame:
    """The messages table of :func:`start_ingest`, or one with ``more_columns``, read as a stream."""
    reader = spark.readStream.schema(MESSAGES_TABLE_SCHEMA if more_columns is None else f"{MESSAGES_TABLE_SCHEMA}, {more_columns}")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(messages_table)


# --- counts -----------------------------------------------------------------


def live_counts(messages: DataFrame, kind: str) -> DataFrame:
    """The streaming aggregate of one count job (``daily``, ``direct``, ``broadcast``)."""
    if kind == "daily":
        return traffic.daily_counts(messages)
    if kind == "direct":
        return traffic.direct_counts(messages)
    if kind == "broadcast":
        return traffic.broadcast_counts(messages)
    raise ValueError(f"unknown count kind {kind!r}; expected one of {COUNT_KINDS}")


def start_counts(
    spark: SparkSession,
    messages_table: str,
    kind: str,
    updates_table: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Keep one count job current as messages arrive.

    Counts are kept per key in state that never expires, and nothing is
    dropped as late.  :func:`current_counts` reads that state as a table.
    Every micro-batch also appends the keys it changed, with their new counts,
    to ``updates_table``, from which :func:`count_update_lines` prints.
    """
    counts = live_counts(read_messages_stream(spark, messages_table), kind)

    return start_query(counts, publish_to(updates_table), checkpoint, available_now, processing_time, output_mode="update")


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current count of every key, read from the state of a :func:`start_counts` query.

    One row per key, however long the query has run. It shows the last
    finished micro-batch and can be read while the query runs.
    """
    return spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.count").alias("message_count"))


LINE_BLOCK = 10_000
"""Report lines that are expanded from one row at a time."""


def count_update_lines(spark: SparkSession, updates_tables: dict[str, str]) -> DataFrame:
    """The live report: one printed line per count increment, per count job.

    A key counted ``c0`` before a micro-batch and ``c1`` after it prints the
    lines for ``c0 + 1`` to ``c1``, so over a whole run every key prints 1, 2,
    ... up to its final count, as the batch reports do.  The previous count
    comes from the key's earlier update (the log holds one row per key and
    micro-batch), and the expansion covers only that batch's new messages.
    """
    formats = {
        "daily": ("== Count ==((%s,%s),%d)", ["recipient", "day"]),
        "direct": ("==Direct Emails Count== : DirectEmail(%s,%d)", ["recipient"]),
        "broadcast": ("==BroadCast Email Count== (%s,%d)", ["sender"]),
    }
    parts = []
    for kind, path in updates_tables.items():
        pattern, keys = formats[kind]
        log = spark.read.parquet(path)
        previous = F.coalesce(F.lag("message_count").over(Window.partitionBy(*keys).orderBy("batch_id")), F.lit(0))
        ranges = log.select(*keys, "batch_id", "message_count", previous.alias("previous"))
        # In two steps, so that a very busy key never becomes one long array.
        starts = F.sequence(F.col("previous") + 1, F.col("message_count"), F.lit(LINE_BLOCK).cast("long"))
        blocks = ranges.where("message_count > previous").select("*", F.explode(starts).alias("first"))
        last = F.least(F.col("first") + LINE_BLOCK - 1, F.col("message_count"))
        steps = blocks.select(*keys, "batch_id", F.explode(F.sequence("first", last)).alias("n"))
        parts.append(
            steps.select(F.lit(kind).alias("job"), "batch_id", F.format_string(pattern, *keys, "n").alias("line"))
        )
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    return lines


# --- clocks -----------------------------------------------------------------


def with_event_time(messages: DataFrame, delay_s: int, time_col: str = "created_at") -> DataFrame:
    """Declare ``time_col`` the event time, tolerating rows up to ``delay_s`` late.

    Stateful steps downstream drop rows older than the newest event time
    seen in earlier micro-batches minus ``delay_s``, and release window state
    once the watermark passes it.
    """
    return messages.withWatermark(time_col, f"{delay_s} seconds")


# --- replies ----------------------------------------------------------------


def live_reply_pairs(
    messages: DataFrame, window_s: int = replies.WINDOW_S, delay_s: int = 60, time_col: str = "created_at"
) -> DataFrame:
    """Reply pairs of a message stream within tumbling windows of ``time_col``.

    Both sides carry a watermark ``delay_s`` behind the newest ``time_col``
    seen; rows older than the watermark are dropped (and reported in the
    query progress as ``numRowsDroppedByWatermark``), and a window's buffered
    rows are released once the watermark passes its end.
    """
    watermarked = with_event_time(messages, delay_s, time_col)
    rows = watermarked.select(
        "source_path",
        "sender",
        F.explode("recipients").alias("recipient"),
        "subject",
        "is_original",
        traffic.sent_ms(F.col("created_at")).alias("sent_ms"),
        F.window(time_col, f"{window_s} seconds").alias("window"),
    ).where(F.col("subject") != "")
    o = rows.where(F.col("is_original")).alias("o")
    r = rows.where(~F.col("is_original")).alias("r")
    joined = o.join(
        r,
        [
            F.col("r.sender") == F.col("o.recipient"),
            F.col("r.recipient") == F.col("o.sender"),
            F.col("r.subject") == F.col("o.subject"),
            F.col("r.window") == F.col("o.window"),
        ],
        "inner",
    )
    return joined.select(
        F.col("r.sender").alias("sender"),
        F.col("r.recipient").alias("recipient"),
        F.col("r.subject").alias("subject"),
        F.col("r.sent_ms").alias("sent_ms"),
        F.col("r.source_path").alias("source_path"),
        F.col("o.source_path").alias("original_path"),
        F.abs(F.col("r.sent_ms") - F.col("o.sent_ms")).alias("delta_ms"),
        F.col("r.window.start").alias("window_start"),
    )


def start_reply_pairs(
    spark: SparkSession,
    messages_table: str,
    pairs_table: str,
    checkpoint: str,
    window_s: int = replies.WINDOW_S,
    delay_s: int = 60,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    time_col: str = "created_at",
    on_time_only: bool = False,
) -> StreamingQuery:
    """Match replies live within windows of ``time_col`` and append the pairs to ``pairs_table``.

    With ``on_time_only``, the messages are those of
    :func:`mailflow.streaming.lateness.start_lateness`, and late ones are left
    out. What is left is never behind Spark's own watermark, so the pairs don't
    depend on the size of micro-batches.
    """
    messages = read_messages_stream(spark, messages_table, max_files_per_trigger, "is_late boolean" if on_time_only else None)
    pairs = live_reply_pairs(messages.where("not is_late") if on_time_only else messages, window_s, delay_s, time_col)

    return start_query(pairs, publish_to(pairs_table), checkpoint, available_now, processing_time)


def live_fastest_responses(pairs: DataFrame) -> DataFrame:
    """Each subject's fastest reply so far, emitted whenever it improves. Write it in ``update`` mode.

    The minimum lives in the state of an aggregate, which never expires, so it
    outlives the windows of the pairs that fed it. A subject's new pairs are
    reduced to one before they are shuffled, however many there are. Of equal
    replies the one that entered first stays, so the fastest reply is an
    improvement only if it entered with the newest micro-batch.
    """
    order = ("delta_ms", "sent_ms", "sender", "recipient")
    seen = (
        pairs.withColumn("entered", F.current_timestamp())
        .groupBy("subject")
        .agg(F.min(F.struct(*order, "entered")).alias("best"), F.max("entered").alias("latest_batch"))
    )
    return seen.where("best.entered = latest_batch").select("subject", "best.delta_ms", "best.sender", "best.recipient", "best.sent_ms")


def start_fastest_responses(
    spark: SparkSession,
    pairs_table: str,
    updates_table: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Keep every subject's fastest reply over a stream of reply pairs."""
    pairs = spark.readStream.schema(PAIRS_TABLE_SCHEMA).parquet(pairs_table)
    best = live_fastest_responses(pairs)

    return start_query(best, publish_to(updates_table), checkpoint, available_now, processing_time, output_mode="update")


def current_fastest(spark: SparkSession, updates_table: str) -> DataFrame:
    """The best reply per subject from the update log of :func:`start_fastest_responses`."""
    return replies.fastest_responses(spark.read.parquet(updates_table))
