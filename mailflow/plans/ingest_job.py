"""The ingestion run: archive files in, ``messages`` and ``rejects`` tables out.

Downstream jobs read the stored messages table instead of parsing the
archive again.  The run parses every scanned file once, keeps the parsed
header fields (not the bodies) cached on the executors while it writes both
tables, and then reconciles the written tables with the scan.  Writing
replaces the previous run's tables, so a rerun over the same archive leaves
them unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mailflow.operators import ingest
from mailflow.sources import current_scan, read_archive, read_archive_tree


@dataclass(frozen=True)
class IngestReport:
    scanned: int
    accepted: int
    rejected: int


class ReconciliationError(RuntimeError):
    """Accepted plus rejected files do not add up to the scanned files."""


def run_ingest(spark: SparkSession, archive_path: str, out_dir: str, tree: bool = False) -> IngestReport:
    """Ingest the archive at ``archive_path`` into ``out_dir/messages`` and ``out_dir/rejects``.

    The archive is a table, or with ``tree`` a directory tree of files. The
    written rows are compared with the files that the scan chooses, which are
    listed apart from the parse.

    Messages are sorted by day within each output file, so the parquet
    statistics let readers skip row groups outside a date range.
    """
    archive = read_archive_tree(spark, archive_path) if tree else read_archive(spark, archive_path)
    columns = [c for c in ingest.MESSAGE_COLUMNS if c != "source_path"] + ["reason"]
    current = ingest.current_archive_copies(archive, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages_path, rejects_path = f"{out_dir}/messages", f"{out_dir}/rejects"
        (
            ingest.accepted(current)
            .select(*ingest.MESSAGE_COLUMNS)
            .sortWithinPartitions("local_date", "source_path")
            .write.mode("overwrite")
            .parquet(messages_path)
        )
        ingest.rejected(current).select("source_path", "reason").write.mode("overwrite").parquet(rejects_path)
    finally:
        current.unpersist()
    report = IngestReport(
        scanned=current_scan(archive).count(),
        accepted=spark.read.parquet(messages_path).count(),
        rejected=spark.read.parquet(rejects_path).count(),
    )
    if report.accepted + report.rejected != report.scanned:
        raise ReconciliationError(
            f"accepted {report.accepted} + rejected {report.rejected} != scanned {report.scanned}"
        )
    return report


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages table written by :func:`run_ingest`."""
    return spark.read.parquet(f"{out_dir}/messages")
