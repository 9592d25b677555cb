"""Reconciliations between jobs, and independence from partitioning and time zone."""

import pytest
from pyspark.sql import functions as F

from mailflow.plans import archive
from mailflow.plans.ingest_job import run_ingest


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_audit_laws(spark, tables):
    audit = archive.ingest_audit(spark, tables).first()
    assert audit.files == audit.scanned + audit.skipped
    assert audit.scanned == audit.accepted + audit.rejected
    assert audit.accepted == audit.broadcasts + audit.directs
    assert audit.scanned == archive.corpus_scan(spark, tables).count()
    assert audit.skipped == archive.skipped_files(spark, tables).count()
    assert audit.rejected == archive.rejected_messages(spark, tables).count()
    by_reason = archive.rejects_by_reason(spark, tables).agg(F.sum("file_count")).first()[0] or 0
    assert by_reason == audit.rejected


def test_count_laws(spark, tables):
    deliveries = archive.deliveries(spark, tables).count()
    daily_total = archive.daily_counts(spark, tables).agg(F.sum("message_count")).first()[0] or 0
    assert daily_total == deliveries
    utc_total = archive.utc_daily_counts(spark, tables).agg(F.sum("message_count")).first()[0] or 0
    assert utc_total == deliveries
    assert archive.daily_count_lines(spark, tables).count() == deliveries

    running = archive.running_daily_counts(spark, tables).groupBy("recipient", "day").agg(
        F.max("running_count").alias("message_count")
    )
    assert sorted(running.collect()) == sorted(archive.daily_counts(spark, tables).collect())
    direct_days = archive.daily_direct_counts(spark, tables).groupBy("recipient").agg(
        F.sum("message_count").alias("message_count")
    )
    assert sorted(direct_days.collect()) == sorted(archive.direct_counts(spark, tables).collect())


def test_reply_laws(spark, tables):
    pairs = archive.reply_pairs(spark, tables)
    nearest = archive.nearest_original_gaps(spark, tables)
    assert (nearest.agg(F.sum("original_count")).first()[0] or 0) == pairs.count()
    originals = archive.originals(spark, tables).count()
    unanswered = archive.unanswered_originals(spark, tables).count()
    answered = pairs.select("original_path", F.col("sender").alias("o_recipient")).distinct().count()
    assert originals == unanswered + answered
    windowed = archive.reply_pairs_windowed(spark, tables)
    assert windowed.where(F.col("delta_ms") >= 150_000).count() == 0


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, tables):
    before = sorted(archive.daily_counts(spark, tables).collect())
    fastest_before = sorted(archive.fastest_responses(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(archive.daily_counts(spark, tables).collect()) == before
        assert sorted(archive.fastest_responses(spark, tables).collect()) == fastest_before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ingest_run_is_repeatable(spark, tables, scratch):
    first = run_ingest(spark, f"{tables}/mail_files.parquet", scratch)
    rows = sorted(spark.read.parquet(f"{scratch}/messages").collect())
    second = run_ingest(spark, f"{tables}/mail_files.parquet", scratch)
    assert first == second
    assert sorted(spark.read.parquet(f"{scratch}/messages").collect()) == rows
    assert first.accepted == archive.ingest_messages(spark, tables).count()
