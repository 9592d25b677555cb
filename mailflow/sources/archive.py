"""The mail archive: one row per copy of a file below the archive root.

An archive arrives either as a table (``source_path, content, landed_at``) or
as a directory tree of files.  The scan rule chooses the files that are
messages: exactly one directory below the root, with ``txt`` in the file
name.  A path written several times is one file whose current copy is the
latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = "source_path string, content string, landed_at timestamp"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive table stored as parquet at ``path``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def scan_reason(source_path: Column) -> Column:
    """Why the scan leaves a path out, or null when the path is scanned.

    ``wrong_depth`` unless the path holds exactly one ``/``; otherwise
    ``not_txt`` unless the file name contains ``txt`` (case-sensitive).
    """
    slashes = F.length(source_path) - F.length(F.replace(source_path, F.lit("/"), F.lit("")))
    name = F.substring_index(source_path, "/", -1)
    return (
        F.when(slashes != 1, F.lit("wrong_depth"))
        .when(~name.contains("txt"), F.lit("not_txt"))
        .otherwise(F.lit(None).cast("string"))
    )


def is_scanned(source_path: Column) -> Column:
    """True for paths the scan reads as messages."""
    slashes = F.length(source_path) - F.length(F.replace(source_path, F.lit("/"), F.lit("")))
    return (slashes == 1) & F.substring_index(source_path, "/", -1).contains("txt")


def current_scan(archive: DataFrame) -> DataFrame:
    """One row per scanned path with the ``landed_at`` of its current copy.

    Only path and time are shuffled; the aggregate is partial, so a path with
    a great many copies collapses on the map side.
    """
    return (
        archive.where(is_scanned(F.col("source_path")))
        .groupBy("source_path")
        .agg(F.max("landed_at").alias("landed_at"))
    )


def skipped_files(archive: DataFrame) -> DataFrame:
    """One row per distinct path the scan leaves out, with the reason."""
    return (
        archive.select("source_path", scan_reason(F.col("source_path")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def redelivered_files(archive: DataFrame) -> DataFrame:
    """Paths written more than once: copies, distinct contents and landing span.

    Contents are compared through their SHA-256 digest, so only 32 bytes per
    copy are shuffled instead of the whole file.
    """
    return (
        archive.select(
            "source_path", "landed_at", F.sha2(F.col("content"), 256).alias("digest")
        )
        .groupBy("source_path")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("digest").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )
