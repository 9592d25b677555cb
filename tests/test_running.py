"""Bucketed running aggregates agree with a plain window over the whole key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mailflow.operators.running import BUCKET, running_aggregates, with_buckets


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        # One hot key holds about a third of the rows; times repeat so ties occur.
        key = "hot" if rng.random() < 0.35 else f"k{rng.randrange(40)}"
        data.append((key, rng.randrange(0, 50) * 3_600_000 + rng.randrange(3), f"p{i:05d}", rng.randrange(-5, 100)))
    return spark.createDataFrame(data, "key string, t long, path string, v long")


@pytest.mark.parametrize("include_current", [True, False])
def test_matches_plain_window(rows, include_current):
    frame_end = Window.currentRow if include_current else -1
    plain = Window.partitionBy("key").orderBy("t", "path").rowsBetween(Window.unboundedPreceding, frame_end)
    expected = rows.select(
        "key",
        "path",
        F.count(F.lit(1)).over(plain).alias("n"),
        F.min("v").over(plain).alias("lo"),
        F.max("v").over(plain).alias("hi"),
        F.sum("v").over(plain).alias("total"),
    )
    got = running_aggregates(
        rows,
        keys=["key"],
        order=[F.col("t"), F.col("path")],
        aggregates=[
            ("n", "count", F.lit(1)),
            ("lo", "min", F.col("v")),
            ("hi", "max", F.col("v")),
            ("total", "sum", F.col("v")),
        ],
        include_current=include_current,
    ).select("key", "path", "n", "lo", "hi", "total")
    if not include_current:
        expected = expected.withColumn("total", F.coalesce("total", F.lit(0)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_no_key(rows):
    plain = Window.orderBy("t", "path").rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select("path", F.max("v").over(plain).alias("hi"))
    got = running_aggregates(
        rows,
        keys=[],
        order=[F.col("t"), F.col("path")],
        aggregates=[("hi", "max", F.col("v"))],
        include_current=False,
    ).select("path", "hi")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_hot_key_at_one_second_is_split(spark):
    rows = spark.range(4000).select(F.lit("hot").alias("key"), F.lit(0).alias("t"), "id")
    # Merging small partitions would hide the split on so few rows.
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in with_buckets(rows, ["key", "t", "id"]).groupBy(BUCKET).count().collect()]
        got = running_aggregates(rows, ["key"], [F.col("t"), F.col("id")], [("n", "count", F.lit(1))])
        assert got.where("n != id + 1").count() == 0 and got.count() == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert len(sizes) > 4 and max(sizes) < 2000
