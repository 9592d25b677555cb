"""Mail traffic: deliveries and the counts built on them.

Every count here is a ``groupBy`` with Spark's partial aggregation, so a hot
key (the bulletin sender, a popular recipient) is reduced on the map side and
only one row per key and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.operators.running import running_aggregates

DAY_FORMAT = "MM/dd/yyyy"


def day_text(local_date: Column) -> Column:
    """A date written as ``MM/dd/yyyy``, the report format of the day key."""
    return F.date_format(local_date, DAY_FORMAT)


def sent_ms(created_at: Column) -> Column:
    """Send instant in epoch milliseconds."""
    return F.unix_millis(created_at)


def marked_first(values: Column, key: Callable[[Column], Column] = lambda v: v) -> Column:
    """An array's values in order as ``(value, is_first)``, so that each distinct ``key`` can count once.

    ``key`` picks what to compare; the values must sort by it first.
    """
    ordered = F.sort_array(values)
    return F.transform(
        ordered,
        lambda v, i: F.struct(v.alias("value"), (~key(v).eqNullSafe(key(F.get(ordered, i - 1)))).alias("is_first")),
    )


def deliveries(messages: DataFrame) -> DataFrame:
    """One row per message and distinct recipient; messages with none give no row."""
    return messages.select(
        "source_path",
        "sender",
        F.explode("recipients").alias("recipient"),
        "subject",
        "is_original",
        "label",
        "local_date",
        sent_ms(F.col("created_at")).alias("sent_ms"),
    )


def daily_counts(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Messages received per recipient and written day (``MM/dd/yyyy``), apart for each value of ``by``."""
    return (
        messages.select(*by, F.explode("recipients").alias("recipient"), day_text(F.col("local_date")).alias("day"))
        .groupBy(*by, "recipient", "day")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def utc_daily_counts(messages: DataFrame) -> DataFrame:
    """Messages received per recipient and UTC calendar day of the send instant.

    The UTC date is taken from the epoch seconds, so the session time zone
    does not move any message to another day.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("created_at")) / 86400).cast("int"))
    return (
        messages.select(F.explode("recipients").alias("recipient"), day_text(utc_day).alias("day"))
        .groupBy("recipient", "day")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def direct_messages(messages: DataFrame) -> DataFrame:
    """Messages with exactly one distinct recipient."""
    return messages.where(F.size("recipients") == 1)


def broadcast_messages(messages: DataFrame) -> DataFrame:
    """Messages with two or more distinct recipients."""
    return messages.where(F.size("recipients") > 1)


def direct_counts(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Direct messages per sole recipient, apart for each value of ``by``."""
    return (
        direct_messages(messages)
        .select(*by, F.col("recipients")[0].alias("recipient"))
        .groupBy(*by, "recipient")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def broadcast_counts(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Broadcasts (messages, not deliveries) per sender, apart for each value of ``by``."""
    return (
        broadcast_messages(messages)
        .groupBy(*by, "sender")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def daily_direct_counts(messages: DataFrame) -> DataFrame:
    """Direct messages per sole recipient and written day."""
    return (
        direct_messages(messages)
        .select(F.col("recipients")[0].alias("recipient"), day_text(F.col("local_date")).alias("day"))
        .groupBy("recipient", "day")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def daily_broadcast_counts(messages: DataFrame) -> DataFrame:
    """Broadcasts per sender and written day."""
    return (
        broadcast_messages(messages)
        .select("sender", day_text(F.col("local_date")).alias("day"))
        .groupBy("sender", "day")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def daily_sent_counts(messages: DataFrame) -> DataFrame:
    """Messages sent per sender and written day, with or without recipients."""
    return (
        messages.select("sender", day_text(F.col("local_date")).alias("day"))
        .groupBy("sender", "day")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def recipient_label_counts(delivery_rows: DataFrame) -> DataFrame:
    """Deliveries per recipient, split into direct and broadcast ones."""
    return delivery_rows.groupBy("recipient").agg(
        F.count_if(F.col("label") == "direct").alias("direct_received"),
        F.count_if(F.col("label") == "broadcast").alias("broadcast_received"),
    )


def pair_message_counts(delivery_rows: DataFrame) -> DataFrame:
    """Traffic per (sender, recipient): deliveries, direct ones, first and last send."""
    return delivery_rows.groupBy("sender", "recipient").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(F.col("label") == "direct").alias("direct_count"),
        F.min("sent_ms").alias("first_sent_ms"),
        F.max("sent_ms").alias("last_sent_ms"),
    )


def daily_label_counts(messages: DataFrame) -> DataFrame:
    """Per written day: direct and broadcast messages sent and their deliveries."""
    return messages.groupBy("local_date").agg(
        F.count_if(F.col("label") == "direct").alias("direct_messages"),
        F.count_if(F.col("label") == "broadcast").alias("broadcast_messages"),
        F.sum(F.size("recipients")).cast("long").alias("deliveries"),
    )


def broadcast_sizes(messages: DataFrame) -> DataFrame:
    """Per broadcast sender: broadcasts, their deliveries and the largest audience."""
    return (
        broadcast_messages(messages)
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("broadcasts"),
            F.sum(F.size("recipients")).cast("long").alias("deliveries"),
            F.max(F.size("recipients")).alias("largest"),
        )
    )


def top_daily_recipients(daily: DataFrame) -> DataFrame:
    """Per day the recipient with the most messages; ties to the smallest address.

    A struct minimum over ``(-count, recipient)`` is an ordinary partial
    aggregate, so no day is ever sorted in one task.
    """
    best = F.min(F.struct((-F.col("message_count")).alias("neg_count"), F.col("recipient")))
    return (
        daily.groupBy("day")
        .agg(best.alias("best"))
        .select("day", F.col("best.recipient").alias("recipient"), (-F.col("best.neg_count")).alias("message_count"))
    )


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` largest counts, ties to the smaller key, with rank 1..k.

    ``orderBy().limit()`` plans as a take-ordered step that keeps only ``k``
    rows per task; the rank is numbered over those ``k`` rows.
    """
    top = counts.orderBy(F.col("message_count").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("message_count").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "message_count")


def busiest_days(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with most messages sent; ties to the earlier day."""
    per_day = messages.groupBy("local_date").agg(F.count(F.lit(1)).alias("message_count"))
    top = per_day.orderBy(F.col("message_count").desc(), F.col("local_date").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("message_count").desc(), F.col("local_date").asc()))
    return top.select(rank.cast("int").alias("rank"), "local_date", "message_count")


def running_daily_counts(messages: DataFrame) -> DataFrame:
    """Each delivery with its recipient's count for that day so far, in send order."""
    rows = messages.select(
        F.explode("recipients").alias("recipient"),
        day_text(F.col("local_date")).alias("day"),
        "source_path",
        "created_at",
    )
    counted = running_aggregates(
        rows,
        keys=["recipient", "day"],
        order=[F.col("created_at"), F.col("source_path")],
        aggregates=[("running_count", "count", F.lit(1))],
    )
    return counted.select("recipient", "day", "source_path", "running_count")


def running_direct_counts(messages: DataFrame) -> DataFrame:
    """Each direct message with its recipient's direct count so far, in send order."""
    rows = direct_messages(messages).select(
        F.col("recipients")[0].alias("recipient"), "source_path", "created_at"
    )
    counted = running_aggregates(
        rows,
        keys=["recipient"],
        order=[F.col("created_at"), F.col("source_path")],
        aggregates=[("running_count", "count", F.lit(1))],
    )
    return counted.select("recipient", "source_path", "running_count")


def running_broadcast_counts(messages: DataFrame) -> DataFrame:
    """Each broadcast with its sender's broadcast count so far, in send order."""
    rows = broadcast_messages(messages).select("sender", "source_path", "created_at")
    counted = running_aggregates(
        rows,
        keys=["sender"],
        order=[F.col("created_at"), F.col("source_path")],
        aggregates=[("running_count", "count", F.lit(1))],
    )
    return counted.select("sender", "source_path", "running_count")


# The domain of an address: the text after its last "@", up to a closing
# angle bracket or the end, without white space.
DOMAIN_PATTERN = r"@([^@<>\s]+)>?\s*$"


def recipient_domain_counts(messages: DataFrame) -> DataFrame:
    """Messages and deliveries received per recipient domain and written day.

    The domain is lower-cased; addresses without one (group names) are left
    out.  A message to several people of one domain counts once in
    ``message_count`` and once per person in ``deliveries``.
    """
    domains = F.transform("recipients", lambda r: F.lower(F.regexp_extract(r, DOMAIN_PATTERN, 1)))
    return (
        messages.select(day_text(F.col("local_date")).alias("day"), F.inline(marked_first(domains)))
        .where(F.col("value") != "")
        .groupBy(F.col("value").alias("domain"), "day")
        .agg(F.count_if("is_first").alias("message_count"), F.count(F.lit(1)).alias("deliveries"))
    )


USUAL_DAYS = 28


def unusual_days(messages: DataFrame) -> DataFrame:
    """Days on which someone received far more messages than on the 28 days before.

    ``usual_count`` is the mean of those days, days without mail included, and
    ``deviation`` their standard deviation, at least 1. A day is unusual above
    the mean plus three deviations; a person's first 28 days are not judged.
    The comparison is made in whole numbers, so it is exact.
    """
    daily = messages.select(F.explode("recipients").alias("recipient"), "local_date").groupBy("recipient", "local_date").agg(F.count(F.lit(1)).alias("n"))
    day = F.unix_date("local_date")
    person = Window.partitionBy("recipient")
    before = person.orderBy(day).rangeBetween(-USUAL_DAYS, -1)
    seen = daily.select(
        "*",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).alias("squares"),
        (day - F.min(day).over(person)).alias("age"),
    )
    spread = F.greatest(USUAL_DAYS * F.col("squares") - F.col("total") * F.col("total"), F.lit(USUAL_DAYS**2).cast("long"))
    above = USUAL_DAYS * F.col("n") - F.col("total")
    return seen.where((F.col("age") >= USUAL_DAYS) & (above > 0) & (above * above > 9 * spread)).select(
        "recipient",
        day_text(F.col("local_date")).alias("day"),
        F.col("n").alias("message_count"),
        (F.col("total") / USUAL_DAYS).alias("usual_count"),
        (F.sqrt(spread.cast("double")) / USUAL_DAYS).alias("deviation"),
    )


SUMMARY_SIZE = 10_000
"""Recipients kept in one day's summary. Leaving out the rest costs a recipient at most 1/10,000 of the day's mail."""


def daily_summaries(messages: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``local_date, recipient, message_count`` of each day's heaviest receivers of mail, at most ``size`` a day."""
    daily = messages.select("local_date", F.explode("recipients").alias("recipient")).groupBy("local_date", "recipient").agg(F.count(F.lit(1)).alias("message_count"))
    heaviest = Window.partitionBy("local_date").orderBy(F.desc("message_count"), "recipient")
    return daily.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= size).drop("place")


def top_of_summaries(summaries: DataFrame, period: Column, k: int) -> DataFrame:
    """``period, rank, recipient, estimated_count``: the ``k`` heaviest receivers of each period of days.

    Summaries of any days add up, so no message is read again. A count is
    never too high, and too low by at most 1/10,000 of the period's mail.
    """
    summed = summaries.groupBy(period.alias("period"), "recipient").agg(F.sum("message_count").alias("estimated_count"))
    heaviest = Window.partitionBy("period").orderBy(F.desc("estimated_count"), "recipient")
    ranked = summed.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= k)
    return ranked.select("period", "rank", "recipient", "estimated_count")
