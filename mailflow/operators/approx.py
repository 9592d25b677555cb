"""Approximate answers at a fraction of the cost of exact ones.

Distinct counts use Spark's HyperLogLog++ sketch (``approx_count_distinct``), a
partial aggregate whose per-task state has a fixed size, so a hot key costs
no more than a cold one. Quantiles of reply gaps thin out the originals of long
threads instead of listing every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.operators.replies import THREAD_KEY, by_thread
from mailflow.operators.running import running_aggregates
from mailflow.operators.traffic import top_k

# Relative standard deviations of the distinct-count sketches.  About 95% of
# estimates fall within two of them: 8% against the 10% allowance for
# correspondents (one sketch per recipient, so a small one of about 2 KB),
# 4% against the 5% allowance for busy days (few days, so a larger one).
CORRESPONDENTS_RSD = 0.04
DAILY_PEOPLE_RSD = 0.02

# Runs of originals a reply is compared with: ranks are off by at most n / 200,
# well inside an allowance of n / 100.
ORIGINAL_RUNS = 800


def approx_distinct_correspondents(delivery_rows: DataFrame, rsd: float = CORRESPONDENTS_RSD) -> DataFrame:
    """Per recipient: exact deliveries and an estimate of distinct senders.

    The estimate is clamped to ``[1, exact deliveries]``, bounds the exact
    value always respects.
    """
    counted = delivery_rows.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("exact_deliveries"),
        F.approx_count_distinct("sender", rsd).alias("estimate"),
    )
    return counted.select(
        "recipient",
        "exact_deliveries",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("exact_deliveries")).cast("long").alias("correspondents"),
    )


def approx_daily_active_people(messages: DataFrame, rsd: float = DAILY_PEOPLE_RSD) -> DataFrame:
    """Per written day: exact messages and an estimate of distinct people.

    People are the senders and recipients together.  Each message becomes
    its sender (position 0) followed by its other recipients, so one pass
    counts both the messages and the people.
    """
    people = messages.select(
        "local_date",
        F.posexplode(F.array_union(F.array(F.col("sender")), F.col("recipients"))).alias("pos", "person"),
    )
    counted = people.groupBy("local_date").agg(
        F.count_if(F.col("pos") == 0).alias("messages"),
        F.approx_count_distinct("person", rsd).alias("estimate"),
    )
    return counted.select(
        "local_date",
        "messages",
        F.greatest(F.col("estimate"), F.lit(1)).cast("long").alias("active_people"),
    )


def approx_reply_gap_quantiles(delivery_rows: DataFrame, most_runs: int = ORIGINAL_RUNS) -> DataFrame:
    """Per subject: exact pair count, approximate median and 90th percentile gap.

    The originals of a thread are cut into at most ``most_runs`` runs of
    neighbours in time. A reply meets each run once, with the gap to its first
    original standing for all of them, so a long thread costs its replies times
    the runs and not times its originals. Only the two runs in which a gap's
    bounds fall can be counted wrongly: ranks are off by at most four in
    ``most_runs``. Threads with no more originals than runs are exact.
    """
    rows = by_thread(delivery_rows).groupBy(*THREAD_KEY, "is_original", "t").agg(F.count(F.lit(1)).alias("n"))
    originals = running_aggregates(rows.where("is_original"), THREAD_KEY, [F.col("t")], [("upto", "sum", F.col("n"))])
    sizes = originals.groupBy(*THREAD_KEY).agg(F.ceil(F.max("upto") / most_runs).alias("run_size"))
    run = F.floor((F.col("upto") - 1) / F.col("run_size"))
    runs = (
        originals.join(sizes, [*THREAD_KEY])
        .groupBy(*THREAD_KEY, run.alias("run"))
        .agg(F.min("t").alias("first_t"), F.sum("n").alias("originals"))
    )
    gaps = (
        rows.where("not is_original")
        .join(runs, [*THREAD_KEY])
        .groupBy("subject", F.abs(F.col("t") - F.col("first_t")).alias("delta_ms"))
        .agg(F.sum(F.col("n") * F.col("originals")).alias("pairs"))
    )
    ranked = running_aggregates(gaps, ["subject"], [F.col("delta_ms")], [("upto", "sum", F.col("pairs"))])
    totals = ranked.groupBy("subject").agg(F.max("upto").alias("pair_count"))
    # The first gap at or beyond a tenth of the pairs times ``tenths``.
    reached = lambda tenths: F.min(F.when(10 * F.col("upto") >= tenths * F.col("pair_count"), F.col("delta_ms")))
    return (
        ranked.join(totals, "subject")
        .groupBy("subject", "pair_count")
        .agg(reached(5).alias("median_ms"), reached(9).alias("p90_ms"))
    )


def approx_top_recipients(delivery_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest recipients by deliveries, ranked by count.

    Counting with partial aggregation is exact and costs one shuffle of one
    row per recipient and task; the top ``k`` is then a take-ordered step.
    Exact counts sit inside every error allowance of a heavy-hitter sketch.
    """
    counts = delivery_rows.groupBy("recipient").agg(F.count(F.lit(1)).alias("message_count"))
    return top_k(counts, "recipient", k).withColumnRenamed("message_count", "estimated_count")
