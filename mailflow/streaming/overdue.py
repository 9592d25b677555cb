"""Alerts for direct mail that gets no answer in time.

A message to one person is watched from its arrival. Its key is who asks, who
should answer, and the subject, under which an answer arrives as well. State
holds the messages still waiting and the latest answer; an event-time timer
raises the alert. The clock is the arrival of mail, not the wall clock, so a
stopped job loses no alert and raises none twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from mailflow.streaming.jobs import publish_to, read_messages_stream, start_query

ALERTS_TABLE_SCHEMA = (
    "source_path string, sender string, recipient string, subject string, arrived_at timestamp, due_at timestamp, batch_id bigint"
)

SLACK = "30 days"
"""How far behind the newest arrival a message may still be read, for instance after ingest fell behind."""

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AnswerWatch(StatefulProcessor):
    """Watches the messages of one asker, answerer and subject; times are microseconds of arrival."""

    def __init__(self, wait_s: int):
        self.wait = wait_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "source_path string", "arrived long")
        self.answered = handle.getValueState("answered", "arrived long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for row in sorted((row for row in rows if row.source_path is not None), key=lambda row: (row.arrived, row.feed_seq)):
            answered = self.answered.get()[0] if self.answered.exists() else None
            if not row.is_original:
                for (path,), (arrived,) in list(self.waiting.iterator()):
                    if abs(row.arrived - arrived) <= self.wait:
                        self.waiting.removeKey((path,))
                self.answered.update((max(row.arrived, answered or row.arrived),))
            elif answered is None or abs(row.arrived - answered) > self.wait:
                self.waiting.updateValue((row.source_path,), (row.arrived,))
                self.handle.registerTimer(self._due(row.arrived))
        return iter(())

    def _due(self, arrived: int) -> int:
        """The first millisecond that is later than the due time."""
        return (arrived + self.wait) // 1000 + 1

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for (path,), (arrived,) in list(self.waiting.iterator()):
            if self._due(arrived) <= expiredTimerInfo.getExpiryTimeInMs():
                self.waiting.removeKey((path,))
                yield Row(source_path=path, sender=key[0], recipient=key[1], subject=key[2], arrived=arrived, due=arrived + self.wait)


def overdue_messages(messages: DataFrame, clock: DataFrame, wait_s: int) -> DataFrame:
    """Direct originals without an answer from ``wait_s`` before to ``wait_s`` after their arrival, each when it falls due.

    ``clock`` is a stream of arrivals (``arrived_at``) that also tells of mail
    which is no message; time only moves on with it and with the messages.
    """
    parties = F.when(
        F.col("is_original") & (F.size("recipients") == 1), F.array(F.struct(F.col("sender").alias("asker"), F.col("recipients")[0].alias("answerer")))
    ).when(~F.col("is_original"), F.transform("recipients", lambda r: F.struct(r.alias("asker"), F.col("sender").alias("answerer"))))
    named = messages.where(F.col("subject") != "").select("subject", "source_path", "is_original", "feed_seq", "arrived_at", F.explode(parties).alias("p"))
    ticks = clock.select("arrived_at")
    rows = named.select("p.*", *[c for c in named.columns if c != "p"]).unionByName(ticks, allowMissingColumns=True)
    # The watermark is the newest arrival itself. Rows are dated later by the slack, so that none counts as late.
    dated = rows.select(
        "*", F.unix_micros("arrived_at").alias("arrived"), (F.col("arrived_at") + F.expr(f"INTERVAL {SLACK}")).alias("dated")
    ).withWatermark("dated", SLACK)
    alerts = dated.groupBy("asker", "answerer", "subject").transformWithState(
        statefulProcessor=AnswerWatch(wait_s),
        outputStructType="source_path string, sender string, recipient string, subject string, arrived long, due long",
        outputMode="Append",
        timeMode="EventTime",
    )
    return alerts.select(
        "source_path", "sender", "recipient", "subject", F.timestamp_micros("arrived").alias("arrived_at"), F.timestamp_micros("due").alias("due_at")
    )


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with state in RocksDB, which timers need; a running query keeps it."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


def start_overdue_alerts(
    spark: SparkSession,
    messages_table: str,
    clock_table: str,
    alerts_table: str,
    checkpoint: str,
    wait_s: int,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Append an alert to ``alerts_table`` when a message of the live ingest has waited ``wait_s`` for an answer.

    ``clock_table`` is the one that the ingest publishes. Every micro-batch
    reads all that is there, so the clock is never ahead of the messages when
    a timer is due.
    """
    clock = spark.readStream.schema("arrived_at timestamp, batch_id bigint").parquet(clock_table)
    alerts = overdue_messages(read_messages_stream(spark, messages_table), clock, wait_s)
    with rocksdb_state(spark):
        return start_query(alerts, publish_to(alerts_table), checkpoint, available_now, processing_time)


def read_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERTS_TABLE_SCHEMA).parquet(alerts_table).drop("batch_id")
