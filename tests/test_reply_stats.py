"""Reply statistics without pairs agree with statistics over the listed pairs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mailflow.operators import replies

PEOPLE = ["a@x.test", "b@x.test", "c@x.test", "d@x.test"]
SUBJECTS = ["schedule", "budget", "plan"]


@pytest.fixture(scope="module")
def delivery_rows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        # "schedule" between a and b is the long thread: most rows fall into it.
        if rng.random() < 0.6:
            sender, recipient, subject = rng.choice([("a@x.test", "b@x.test"), ("b@x.test", "a@x.test")]) + ("schedule",)
        else:
            sender, recipient = rng.sample(PEOPLE, 2)
            subject = rng.choice(SUBJECTS + [""])
        sent = 1_000_000_000_000 + rng.randrange(0, 40) * 86_400_000 + rng.randrange(0, 5) * 1000
        rows.append(
            (f"{i % 8}/{i}.txt", sender, recipient, subject, rng.random() < 0.5, "direct", dt.date(2001, 1, 1), sent)
        )
    return spark.createDataFrame(
        rows,
        "source_path string, sender string, recipient string, subject string, is_original boolean, "
        "label string, local_date date, sent_ms long",
    )


def test_stats_match_pairs(delivery_rows):
    o, r = replies.originals(delivery_rows), replies.replies(delivery_rows)
    pairs = replies.reply_pairs(o, r).join(
        o.select(F.col("source_path").alias("original_path"), F.col("sent_ms").alias("o_ms")), "original_path"
    )
    expected = pairs.groupBy("source_path", "recipient").agg(
        F.count(F.lit(1)).alias("original_count"),
        F.count_if(F.col("o_ms") > F.col("sent_ms")).alias("originals_after"),
        F.min("delta_ms").alias("nearest_delta_ms"),
        F.sum("delta_ms").cast("decimal(38,0)").alias("total_delta_ms"),
    )
    stats = replies.answered_stats(replies.reply_stats(delivery_rows)).select(
        "source_path", "recipient", "original_count", "originals_after", "nearest_delta_ms", "total_delta_ms"
    )
    assert sorted(stats.collect()) == sorted(expected.collect())
    unmatched = replies.reply_stats(delivery_rows).where(F.col("original_count") == 0)
    assert unmatched.where(F.col("nearest_delta_ms").isNotNull()).count() == 0
    assert unmatched.count() + stats.count() == r.count()


def test_fastest_two_ways(delivery_rows):
    o, r = replies.originals(delivery_rows), replies.replies(delivery_rows)
    from_pairs = replies.fastest_responses(replies.reply_pairs(o, r))
    from_stats = replies.fastest_from_stats(replies.reply_stats(delivery_rows))
    assert sorted(from_pairs.collect()) == sorted(from_stats.collect())


def test_running_fastest_ends_at_fastest(delivery_rows):
    o, r = replies.originals(delivery_rows), replies.replies(delivery_rows)
    pairs = replies.reply_pairs(o, r)
    running = replies.running_fastest_responses(pairs)
    last = running.groupBy("subject").agg(F.min("running_min_ms").alias("delta_ms"))
    fastest = replies.fastest_responses(pairs).select("subject", "delta_ms")
    assert sorted(last.collect()) == sorted(fastest.collect())
    # Running minima never increase along the send order.
    ordered = running.orderBy("subject", "sent_ms", "source_path", "recipient", "original_path").collect()
    for before, after in zip(ordered, ordered[1:]):
        if before.subject == after.subject:
            assert after.running_min_ms <= before.running_min_ms
