"""Reply matching: which reply answers which original, and how fast.

A reply delivery ``r`` matches an original delivery ``o`` of the same
subject between the same two people in the other direction:
``r.sender = o.recipient``, ``r.recipient = o.sender``, ``r.subject =
o.subject``.  Every original pairs with every matching reply, with no time
limit; the gap is ``|r.sent_ms - o.sent_ms|``.

Listing the pairs is an equi-join whose output grows with the product of a
thread's originals and replies.  The aggregates over pairs (fastest reply,
pair counts, mean gap, replies that came first) do not list them:
:func:`reply_stats` computes, for every reply delivery, the number of
matching originals, how many come after it, the nearest gap and the sum of
all gaps from running counts and sums over originals in time order, split
by rows so a long thread is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.operators.running import BUCKET, running_aggregates, with_buckets
from mailflow.session import materialize

WINDOW_S = 150
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# The thread key as seen from the original's side: subject, original sender
# (the reply's recipient) and original recipient (the reply's sender).
THREAD_KEY = ("subject", "party_a", "party_b")

SIDE_COLUMNS = ("source_path", "sender", "recipient", "subject", "sent_ms")

_EXACT = "decimal(38,0)"


def originals(delivery_rows: DataFrame) -> DataFrame:
    """Original deliveries with a non-empty subject."""
    return delivery_rows.where(F.col("is_original") & (F.col("subject") != "")).select(*SIDE_COLUMNS)


def replies(delivery_rows: DataFrame) -> DataFrame:
    """Reply deliveries with a non-empty subject."""
    return delivery_rows.where(~F.col("is_original") & (F.col("subject") != "")).select(*SIDE_COLUMNS)


def _pair_condition(extra: list[Column] | None = None) -> list[Column]:
    """Join condition between sides aliased ``o`` (originals) and ``r`` (replies)."""
    condition = [
        F.col("r.sender") == F.col("o.recipient"),
        F.col("r.recipient") == F.col("o.sender"),
        F.col("r.subject") == F.col("o.subject"),
    ]
    return condition + (extra or [])


def _pair_columns() -> list[Column]:
    return [
        F.col("r.sender").alias("sender"),
        F.col("r.recipient").alias("recipient"),
        F.col("r.subject").alias("subject"),
        F.col("r.sent_ms").alias("sent_ms"),
        F.col("r.source_path").alias("source_path"),
        F.col("o.source_path").alias("original_path"),
        F.abs(F.col("r.sent_ms") - F.col("o.sent_ms")).alias("delta_ms"),
    ]


def reply_pairs(original_rows: DataFrame, reply_rows: DataFrame) -> DataFrame:
    """Every (reply delivery, original delivery) pair with its absolute gap.

    An inner equi-join on the three-part key; adaptive execution splits a
    skewed key's partition across tasks.
    """
    o = original_rows.alias("o")
    r = reply_rows.alias("r")
    return o.join(r, _pair_condition(), "inner").select(*_pair_columns())


def reply_pairs_windowed(
    original_rows: DataFrame, reply_rows: DataFrame, window_s: int = WINDOW_S, time_col: str = "sent_ms"
) -> DataFrame:
    """Pairs whose two deliveries fall in the same tumbling window.

    Windows are consecutive spans of ``window_s`` seconds aligned to the Unix
    epoch over ``time_col`` (epoch milliseconds; the send time by default).
    The window number joins the key, so each window of a thread is its own
    join group.
    """
    width = 1000 * window_s
    o = original_rows.withColumn("window_id", F.floor(F.col(time_col) / F.lit(width))).alias("o")
    r = reply_rows.withColumn("window_id", F.floor(F.col(time_col) / F.lit(width))).alias("r")
    same_window = [F.col("r.window_id") == F.col("o.window_id")]
    return o.join(r, _pair_condition(same_window), "inner").select(
        *_pair_columns(),
        F.timestamp_millis((F.col("r.window_id") * F.lit(width)).cast("long")).alias("window_start"),
    )


def fastest_responses(pairs: DataFrame, gap_col: str = "delta_ms") -> DataFrame:
    """Per subject the smallest gap and the reply achieving it.

    Ties go to the smaller reply ``sent_ms``, then ``sender``, then
    ``recipient``: a struct minimum, which aggregates partially.
    """
    best = F.min(F.struct(F.col(gap_col).alias("delta_ms"), "sent_ms", "sender", "recipient"))
    return (
        pairs.groupBy("subject")
        .agg(best.alias("best"))
        .select("subject", "best.delta_ms", "best.sender", "best.recipient", "best.sent_ms")
    )


def by_thread(delivery_rows: DataFrame) -> DataFrame:
    """Deliveries with a subject, keyed by their thread as seen from the original's side."""
    orig = F.col("is_original")
    return delivery_rows.where(F.col("subject") != "").select(
        "subject",
        F.when(orig, F.col("sender")).otherwise(F.col("recipient")).alias("party_a"),
        F.when(orig, F.col("recipient")).otherwise(F.col("sender")).alias("party_b"),
        F.col("sent_ms").alias("t"),
        "is_original",
        "source_path",
        "local_date",
    )


def reply_stats(delivery_rows: DataFrame) -> DataFrame:
    """Per reply delivery, what its pairs add up to, without forming the pairs.

    Takes the deliveries (originals and replies together) and returns one
    row per reply delivery with a subject: its ``source_path, sender,
    recipient, subject, sent_ms, local_date`` plus

    * ``original_count``: matching originals (its number of pairs);
    * ``originals_after``: those sent strictly after the reply;
    * ``nearest_delta_ms``: the smallest gap (null without originals);
    * ``total_delta_ms``: the sum of all its gaps, as an exact decimal.

    Each delivery is keyed by its thread as seen from the original's side
    (a reply's sender and recipient swap places) and ordered by time.
    The rows are cut into even slices in that order, so a long thread spans
    several.  Within each ``(key, slice)`` range windows count and sum the
    originals before, at and after each reply; slice totals, folded over
    earlier and later slices of the key, add the rest.  One pass over the
    deliveries feeds both sides, and no step holds a whole thread.
    """
    both = with_buckets(by_thread(delivery_rows), [*THREAD_KEY, "t"])
    part = [*THREAD_KEY, BUCKET]
    ordered = Window.partitionBy(*part).orderBy("t")
    before = ordered.rangeBetween(Window.unboundedPreceding, -1)
    upto = ordered.rangeBetween(Window.unboundedPreceding, 0)
    # Later originals come first in descending order. A frame that grows costs
    # one step per row; one that ends at the last row is read anew for each.
    after = Window.partitionBy(*part).orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    orig_t = F.when(F.col("is_original"), F.col("t"))
    orig_exact = orig_t.cast(_EXACT)
    local = materialize(
        both.select(
            "*",
            F.count(orig_t).over(before).alias("n_before"),
            F.sum(orig_exact).over(before).alias("sum_before"),
            F.max(orig_t).over(before).alias("last_before"),
            F.count(orig_t).over(upto).alias("n_upto"),
            F.sum(orig_exact).over(upto).alias("sum_upto"),
            F.min(orig_t).over(after).alias("first_after"),
        )
    )
    totals = local.groupBy(*part).agg(
        F.count(orig_t).alias("b_count"),
        F.sum(orig_exact).alias("b_sum"),
        F.max(orig_t).alias("b_last"),
        F.min(orig_t).alias("b_first"),
    )
    by_bucket = Window.partitionBy(*THREAD_KEY).orderBy(BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*THREAD_KEY).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *part,
        "b_count",
        "b_sum",
        F.sum("b_count").over(earlier).alias("p_n_before"),
        F.sum("b_sum").over(earlier).alias("p_sum_before"),
        F.max("b_last").over(earlier).alias("p_last_before"),
        F.sum("b_count").over(later).alias("p_n_after"),
        F.sum("b_sum").over(later).alias("p_sum_after"),
        F.min("b_first").over(later).alias("p_first_after"),
    )
    reply_local = local.where(~F.col("is_original"))
    joined = reply_local.join(prefix, on=part, how="inner")
    t = F.col("t")
    n_before = F.col("n_before") + F.coalesce(F.col("p_n_before"), F.lit(0))
    n_same = F.col("n_upto") - F.col("n_before")
    n_after = F.col("b_count") - F.col("n_upto") + F.coalesce(F.col("p_n_after"), F.lit(0))
    sum_before = F.coalesce(F.col("sum_before"), F.lit(0)) + F.coalesce(F.col("p_sum_before"), F.lit(0))
    sum_here = F.coalesce(F.col("b_sum"), F.lit(0)) - F.coalesce(F.col("sum_upto"), F.lit(0))
    sum_after = sum_here + F.coalesce(F.col("p_sum_after"), F.lit(0))
    last_before = F.greatest(F.col("last_before"), F.col("p_last_before"))
    first_after = F.least(F.col("first_after"), F.col("p_first_after"))
    nearest = F.when(n_same > 0, F.lit(0).cast("long")).otherwise(
        F.least(t - last_before, first_after - t)
    )
    t_exact = t.cast(_EXACT)
    total = (n_before.cast(_EXACT) * t_exact - sum_before) + (sum_after - n_after.cast(_EXACT) * t_exact)
    return joined.select(
        "source_path",
        F.col("party_b").alias("sender"),
        F.col("party_a").alias("recipient"),
        "subject",
        t.alias("sent_ms"),
        "local_date",
        (n_before + n_same + n_after).cast("long").alias("original_count"),
        n_after.cast("long").alias("originals_after"),
        nearest.cast("long").alias("nearest_delta_ms"),
        total.cast(_EXACT).alias("total_delta_ms"),
    )


def answered_stats(stats: DataFrame) -> DataFrame:
    """Reply deliveries that match at least one original."""
    return stats.where(F.col("original_count") > 0)


def nearest_original_gaps(stats: DataFrame) -> DataFrame:
    """Per matched reply delivery, the gap to its nearest original and their count."""
    return answered_stats(stats).select(
        "source_path",
        "recipient",
        "sender",
        "subject",
        "sent_ms",
        "nearest_delta_ms",
        "original_count",
    )


def fastest_from_stats(stats: DataFrame) -> DataFrame:
    """Fastest reply per subject, from per-reply nearest gaps (same answer as over pairs)."""
    return fastest_responses(answered_stats(stats), gap_col="nearest_delta_ms")


def daily_fastest_responses(stats: DataFrame) -> DataFrame:
    """Per subject and reply day: the fastest gap and the number of pairs."""
    return (
        answered_stats(stats)
        .groupBy("subject", "local_date")
        .agg(
            F.min("nearest_delta_ms").alias("fastest_ms"),
            F.sum("original_count").cast("long").alias("pair_count"),
        )
    )


def response_times_by_replier(stats: DataFrame) -> DataFrame:
    """Per replying sender: pairs, distinct subjects, fastest and mean gap."""
    return (
        answered_stats(stats)
        .groupBy(F.col("sender").alias("replier"))
        .agg(
            F.sum("original_count").cast("long").alias("pair_count"),
            F.count_distinct("subject").alias("subjects"),
            F.min("nearest_delta_ms").alias("fastest_ms"),
            # The exact decimal sum is divided as a double: decimal division
            # would keep only six decimal places.
            (F.sum("total_delta_ms").cast("double") / F.sum("original_count").cast("double")).alias(
                "mean_delta_ms"
            ),
        )
    )


def thread_stats(messages: DataFrame, stats: DataFrame) -> DataFrame:
    """Per subject: originals, replies, distinct senders, pairs, fastest gap and span."""
    threads = (
        messages.where(F.col("subject") != "")
        .groupBy("subject")
        .agg(
            F.count_if(F.col("is_original")).alias("originals"),
            F.count_if(~F.col("is_original")).alias("replies"),
            F.count_distinct("sender").alias("senders"),
            F.min("created_at").alias("first_sent"),
            F.max("created_at").alias("last_sent"),
        )
    )
    paired = (
        answered_stats(stats)
        .groupBy("subject")
        .agg(
            F.sum("original_count").cast("long").alias("pair_count"),
            F.min("nearest_delta_ms").alias("fastest_ms"),
        )
    )
    return threads.join(paired, "subject", "left").select(
        "subject",
        "originals",
        "replies",
        "senders",
        F.coalesce(F.col("pair_count"), F.lit(0).cast("long")).alias("pair_count"),
        "fastest_ms",
        "first_sent",
        "last_sent",
    )


def _reply_keys(reply_rows: DataFrame) -> DataFrame:
    """Distinct thread keys of replies, seen from the original's side."""
    return reply_rows.select(
        "subject",
        F.col("recipient").alias("sender"),
        F.col("sender").alias("recipient"),
    ).distinct()


def thread_response_histogram(delivery_rows: DataFrame) -> DataFrame:
    """Per subject, how many reply gaps last minutes, hours or days.

    No pairs are listed.  The originals less than a width away from a reply
    are those before the end of that span, less those before its start, so
    each reply adds four marks to its thread and a running count of originals
    gives their numbers.
    """
    rows = materialize(by_thread(delivery_rows).select(*THREAD_KEY, "t", "is_original"))

    def mark(shift: int, hour: int, day: int) -> Column:
        return F.struct((F.col("t") + shift).alias("at"), F.lit(hour).alias("hour"), F.lit(day).alias("day"))

    marks = [mark(HOUR_MS, 1, 0), mark(1 - HOUR_MS, -1, 0), mark(DAY_MS, 0, 1), mark(1 - DAY_MS, 0, -1)]
    stops = F.when(F.col("is_original"), F.array(mark(0, 0, 0))).otherwise(F.array(*marks))
    counted = running_aggregates(
        rows.select(*THREAD_KEY, "is_original", F.inline(stops)),
        keys=THREAD_KEY,
        # A mark comes before the originals of its own time.
        order=[F.col("at"), F.col("is_original")],
        aggregates=[("earlier", "count", F.when(F.col("is_original"), 1))],
    )
    within = counted.groupBy("subject").agg(
        F.sum(F.col("earlier") * F.col("hour")).alias("hour"), F.sum(F.col("earlier") * F.col("day")).alias("day")
    )
    sides = rows.groupBy(*THREAD_KEY).agg(
        F.count_if("is_original").alias("originals"), F.count_if(~F.col("is_original")).alias("replies")
    )
    pairs = sides.groupBy("subject").agg(F.sum(F.col("originals") * F.col("replies")).alias("pairs")).where("pairs > 0")
    return pairs.join(within, "subject").select(
        "subject",
        F.col("hour").alias("minutes"),
        (F.col("day") - F.col("hour")).alias("hours"),
        (F.col("pairs") - F.col("day")).alias("days"),
    )


def unanswered_originals(original_rows: DataFrame, reply_rows: DataFrame) -> DataFrame:
    """Original deliveries for which no matching reply delivery exists."""
    return original_rows.join(_reply_keys(reply_rows), ["subject", "sender", "recipient"], "left_anti").select(
        *SIDE_COLUMNS
    )


def answer_rates(original_rows: DataFrame, reply_rows: DataFrame) -> DataFrame:
    """Per sender of originals: original deliveries, answered ones and the rate."""
    keys = _reply_keys(reply_rows).withColumn("answered", F.lit(True))
    marked = original_rows.join(keys, ["subject", "sender", "recipient"], "left")
    return (
        marked.groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("original_deliveries"),
            F.count_if(F.coalesce(F.col("answered"), F.lit(False))).alias("answered"),
        )
        .select(
            "sender",
            "original_deliveries",
            "answered",
            (F.col("answered") / F.col("original_deliveries")).cast("double").alias("answer_rate"),
        )
    )


def reply_pair_summary(original_rows: DataFrame, stats: DataFrame, windowed_pairs: DataFrame) -> DataFrame:
    """One row of totals for the response-time job, in a single aggregate.

    ``stats`` has one row per reply delivery; the other inputs only add
    counts, so the three are stacked and summed rather than joined.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    no_subject = F.lit(None).cast("string")
    stacked = (
        stats.select(
            zero.alias("o"),
            one.alias("r"),
            F.col("original_count").alias("p"),
            F.col("originals_after").alias("first"),
            zero.alias("w"),
            F.when(F.col("original_count") > 0, F.col("subject")).alias("s"),
        )
        .unionByName(
            original_rows.select(
                one.alias("o"), zero.alias("r"), zero.alias("p"), zero.alias("first"), zero.alias("w"), no_subject.alias("s")
            )
        )
        .unionByName(
            windowed_pairs.select(
                zero.alias("o"), zero.alias("r"), zero.alias("p"), zero.alias("first"), one.alias("w"), no_subject.alias("s")
            )
        )
    )
    return stacked.agg(
        F.coalesce(F.sum("o"), zero).alias("original_deliveries"),
        F.coalesce(F.sum("r"), zero).alias("reply_deliveries"),
        F.coalesce(F.sum("p"), zero).alias("pairs"),
        F.coalesce(F.sum("first"), zero).alias("reply_first"),
        F.coalesce(F.sum("w"), zero).alias("same_window"),
        F.count_distinct("s").alias("subjects"),
    )


def running_fastest_responses(pairs: DataFrame) -> DataFrame:
    """Every pair with its subject's smallest gap so far, in reply send order.

    Order: reply ``sent_ms``, then ``source_path``, ``recipient`` and
    ``original_path``.  The running minimum also carries the reply that
    achieved it (ties as in :func:`fastest_responses`) for the report lines.
    """
    best = F.struct("delta_ms", "sent_ms", "sender", "recipient")
    ran = running_aggregates(
        pairs,
        keys=["subject"],
        order=[F.col("sent_ms"), F.col("source_path"), F.col("recipient"), F.col("original_path")],
        aggregates=[("best", "min", best)],
    )
    return ran.select(
        "subject",
        "source_path",
        "recipient",
        "original_path",
        "sent_ms",
        "delta_ms",
        F.col("best.delta_ms").alias("running_min_ms"),
        F.col("best.sender").alias("best_sender"),
        F.col("best.recipient").alias("best_recipient"),
        F.col("best.sent_ms").alias("best_sent_ms"),
    )


def fastest_improvements(stats: DataFrame) -> DataFrame:
    """The replies that beat every earlier reply of their subject, in send order.

    The smallest gap of a reply is the one to its nearest original, so the
    history of a subject's fastest reply follows from :func:`reply_stats`
    without its pairs.
    """
    ran = running_aggregates(
        answered_stats(stats),
        keys=["subject"],
        order=[F.col("sent_ms"), F.col("source_path"), F.col("recipient")],
        aggregates=[("best_before", "min", F.col("nearest_delta_ms"))],
        include_current=False,
    )
    return ran.where(F.col("best_before").isNull() | (F.col("nearest_delta_ms") < F.col("best_before"))).drop("best_before")
