"""Sketch answers stay inside their error allowances."""

import bisect
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailflow.operators import approx, traffic
from mailflow.plans import archive


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_correspondents(spark, tables):
    approx = archive.approx_distinct_correspondents(spark, tables)
    exact = archive.deliveries(spark, tables).groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sender").alias("distinct")
    )
    rows = approx.join(exact, "recipient", "full").collect()
    assert all(r.n == r.exact_deliveries for r in rows)
    assert all(1 <= r.correspondents <= r.exact_deliveries for r in rows)
    close = sum(abs(r.correspondents - r.distinct) <= 0.1 * r.distinct for r in rows)
    assert close >= 0.95 * len(rows)


def test_daily_active_people(spark, tables):
    approx = archive.approx_daily_active_people(spark, tables)
    messages = archive.messages(spark, tables)
    people = messages.select("local_date", F.explode(F.array_union(F.array("sender"), F.col("recipients"))).alias("p"))
    exact = people.groupBy("local_date").agg(F.count_distinct("p").alias("distinct")).join(
        messages.groupBy("local_date").agg(F.count(F.lit(1)).alias("n")), "local_date"
    )
    rows = approx.join(exact, "local_date", "full").collect()
    assert all(r.messages == r.n and r.active_people >= 1 for r in rows)
    close = sum(abs(r.active_people - r.distinct) <= 0.1 * r.distinct for r in rows)
    assert close >= 0.95 * len(rows)


def test_gap_quantiles(spark, tables):
    found = {r.subject: r for r in archive.approx_reply_gap_quantiles(spark, tables).collect()}
    gaps = {}
    for p in archive.reply_pairs(spark, tables).select("subject", "delta_ms").collect():
        gaps.setdefault(p.subject, []).append(p.delta_ms)
    assert set(found) == set(gaps)
    for subject, values in gaps.items():
        values.sort()
        n = len(values)
        row = found[subject]
        assert row.pair_count == n
        for q, got in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            target = min(max(math.ceil(q * n), 1), n)
            slack = 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and any(abs(pos - target) <= slack for pos in positions), (subject, q)


def test_top_recipients(spark, tables):
    top = archive.approx_top_recipients(spark, tables, k=20).collect()
    counts = archive.deliveries(spark, tables).groupBy("recipient").count()
    exact = {r.recipient: r["count"] for r in counts.collect()}
    total = sum(exact.values())
    assert len(top) == min(20, len(exact))
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r.estimated_count - exact[r.recipient]) <= 0.001 * total
        assert exact[r.recipient] >= kth - 0.002 * total
    returned = {r.recipient for r in top}
    assert all(x in returned for x, c in exact.items() if c > kth + 0.002 * total)


def test_monthly_top_recipients(spark, tables):
    counts = (
        archive.messages(spark, tables)
        .select(F.trunc("local_date", "month").alias("month"), F.explode("recipients").alias("recipient"))
        .groupBy("month", "recipient")
        .count()
        .collect()
    )
    exact, found = defaultdict(dict), defaultdict(dict)
    for month, recipient, n in counts:
        exact[month][recipient] = n
    for row in archive.monthly_top_recipients(spark, tables).collect():
        found[row.month][row.recipient] = row.estimated_count
    assert set(found) == set(exact)
    for month, top in found.items():
        total, kth = sum(exact[month].values()), sorted(exact[month].values(), reverse=True)[:20][-1]
        assert len(top) == min(20, len(exact[month]))
        assert all(abs(n - exact[month][recipient]) <= 0.001 * total for recipient, n in top.items())
        assert all(exact[month][recipient] >= kth - 0.002 * total for recipient in top)


def test_small_summaries_undercount_by_their_share(spark):
    rows = [("2001-07-01", [f"p{i}" for i in range(n)]) for n in range(1, 60)] + [("2001-07-02", ["p0"])] * 5
    messages = spark.createDataFrame(rows, "local_date string, recipients array<string>").withColumn("local_date", F.to_date("local_date"))
    summaries = traffic.daily_summaries(messages, size=10)
    assert summaries.groupBy("local_date").count().agg(F.max("count")).first()[0] == 10
    top = traffic.top_of_summaries(summaries, F.lit("all"), 3).orderBy("rank").collect()
    assert [(row.recipient, row.estimated_count) for row in top] == [("p0", 64), ("p1", 58), ("p2", 57)]


def test_gap_quantiles_of_long_threads_without_all_pairs(spark):
    draw = random.Random(5)
    time = lambda: int(10 ** draw.uniform(0, 8)) if draw.random() < 0.7 else 1000
    rows = [(f"o{i}", "ann", "bob", "plan", time(), True) for i in range(1500)]
    rows += [(f"r{i}", "bob", "ann", "plan", time(), False) for i in range(60)]
    rows += [("o", "ann", "cat", "plan", 5, True), ("r", "cat", "ann", "plan", 3, False), ("s", "cat", "ann", "lone", 3, False)]
    schema = "source_path string, sender string, recipient string, subject string, sent_ms long, is_original boolean"
    deliveries = spark.createDataFrame(rows, schema).withColumn("local_date", F.lit(None).cast("date"))
    gaps = sorted([abs(o[4] - r[4]) for o in rows[:1500] for r in rows[1500:1560]] + [2])
    (row,) = approx.approx_reply_gap_quantiles(deliveries).collect()
    assert (row.subject, row.pair_count) == ("plan", len(gaps))
    for share, got in ((0.5, row.median_ms), (0.9, row.p90_ms)):
        target = math.ceil(share * len(gaps))
        assert got in gaps
        assert bisect.bisect_left(gaps, got) + 1 - len(gaps) / 200 <= target <= bisect.bisect_right(gaps, got) + len(gaps) / 200
