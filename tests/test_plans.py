"""Physical plans keep hot keys split and bodies out of shuffles."""

import re

from pyspark.sql import functions as F

from mailflow.operators import replies, traffic
from mailflow.plans import archive
from mailflow.plans.ingest_job import run_ingest
from tests.plans import formatted_plan


def _window_partitions(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan.replace("\n", " "))


def test_running_counts_partition_rows_by_key_and_bucket(spark, small_tables):
    messages = archive.messages(spark, small_tables)
    plan = formatted_plan(traffic.running_broadcast_counts(messages))
    exchanges = re.findall(r"Exchange\s*Input \[\d+\]: \[[^\]]*\]\s*Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert exchanges
    # The only exchange keyed by the sender alone carries bucket totals, not rows.
    for keys in exchanges:
        names = [k.split("#")[0].strip() for k in keys.split(",")[:-1]]
        assert names in (["sender", "_bucket"], ["sender"], ["_bucket", "sender"]) or "source_path" in names


def test_reply_stats_shuffle_rows_by_thread_and_day(spark, small_tables):
    stats = replies.reply_stats(archive.deliveries(spark, small_tables))
    plan = formatted_plan(stats)
    keyed = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    thread_only = [k for k in keyed if "_bucket" not in k and "subject" in k]
    with_bucket = [k for k in keyed if "_bucket" in k]
    assert with_bucket
    # A key-only exchange exists only for the small table of bucket totals.
    assert len(thread_only) <= 1


def test_parsed_bodies_are_never_shuffled(spark, small_tables):
    for job in (archive.direct_counts, archive.ingest_messages, archive.daily_counts):
        exchanges = re.findall(r"\(\d+\) Exchange\n(?:.+\n)*", formatted_plan(job(spark, small_tables)))
        assert exchanges and not any("content#" in e for e in exchanges)


def test_counts_carry_only_their_own_columns(spark, small_tables):
    plan = formatted_plan(archive.direct_counts(spark, small_tables))
    exchanges = " ".join(re.findall(r"\(\d+\) Exchange\n(?:.+\n)*", plan))
    parsed = " ".join(re.findall(r"max_by\(.*", plan))
    assert exchanges and parsed
    assert "recipients" in parsed and not any(c in parsed for c in ("subject", "sender", "local_date"))


def test_jobs_read_an_earlier_ingestion(spark, odd_tables, scratch):
    jobs = (archive.daily_counts, archive.thread_stats, archive.running_direct_counts, archive.recipient_domain_counts)
    parsed = [sorted(job(spark, odd_tables).collect()) for job in jobs]
    run_ingest(spark, f"{odd_tables}/mail_files.parquet", scratch)
    spark.conf.set(archive.INGESTED, scratch)
    try:
        assert "content" not in formatted_plan(archive.daily_counts(spark, odd_tables))
        assert [sorted(job(spark, odd_tables).collect()) for job in jobs] == parsed
    finally:
        spark.conf.unset(archive.INGESTED)
