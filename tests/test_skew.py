"""A thread holding a large share of the rows is split across tasks."""

import random

from pyspark.sql import functions as F

from mailflow.operators import replies


def _hot_thread_deliveries(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        hot = i % 3 != 0
        if hot:
            original = rng.random() < 0.5
            sender, recipient = ("a@x.test", "b@x.test") if original else ("b@x.test", "a@x.test")
            subject = "schedule"
        else:
            original = rng.random() < 0.5
            sender, recipient = f"p{rng.randrange(50)}@x.test", f"q{rng.randrange(50)}@x.test"
            if not original:
                sender, recipient = recipient, sender
            subject = f"topic {rng.randrange(20)}"
        rows.append((f"{i % 8}/{i}.txt", sender, recipient, subject, original, 1_000_000_000_000 + i * 60_000))
    return spark.createDataFrame(
        rows, "source_path string, sender string, recipient string, subject string, is_original boolean, sent_ms long"
    )


def test_pair_join_splits_the_hot_thread(spark):
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = _hot_thread_deliveries(spark)
        pairs = replies.reply_pairs(replies.originals(rows), replies.replies(rows))
        listed = pairs.collect()
        # The plan that just ran, after adaptive re-planning.
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        hot = rows.where(F.col("subject") == "schedule")
        n_orig = hot.where("is_original").count()
        assert sum(1 for p in listed if p.subject == "schedule") == n_orig * (hot.count() - n_orig)
        assert "isFinalPlan=true" in plan
        assert "isSkewJoin=true" in plan or "skew=true" in plan
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
