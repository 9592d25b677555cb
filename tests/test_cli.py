"""The command line lists jobs, writes reports and runs the ingestion."""

import os

from mailflow.__main__ import jobs, main
from mailflow.operators.reports import write_report
from mailflow.plans import archive


def test_every_job_is_listed():
    names = set(jobs())
    assert {"daily_counts", "fastest_responses", "stream_messages", "message_times"} <= names
    assert "shared_messages" in names and "messages" in names


def test_text_report_round_trip(spark, small_tables, scratch):
    lines = archive.direct_count_lines(spark, small_tables)
    write_report(lines, f"{scratch}/direct")
    written = [r.value for r in spark.read.text(f"{scratch}/direct").collect()]
    assert sorted(written) == sorted(r.line for r in lines.collect())


def test_run_writes_text_for_line_jobs(spark, small_tables, scratch):
    assert main(["run", "broadcast_count_lines", "--tables", small_tables, "--out", f"{scratch}/lines"]) == 0
    files = [f for f in os.listdir(f"{scratch}/lines") if f.startswith("part-")]
    assert files
    assert main(["run", "broadcast_counts", "--tables", small_tables, "--out", f"{scratch}/counts"]) == 0
    assert spark.read.parquet(f"{scratch}/counts").count() == archive.broadcast_counts(spark, small_tables).count()
