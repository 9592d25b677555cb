"""Publishing a table piece by piece, each piece exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists, in any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(name).isFile()


def publish_once(rows: DataFrame, folder: str) -> bool:
    """Add ``rows`` to a table as ``folder``, unless an earlier attempt already did; say whether it was added.

    The rows are written to a hidden folder beside it, which readers skip, and
    then renamed, so readers see all of a piece or nothing, and never see it
    change. They are computed in either case: a live query that repeats a
    batch needs that to keep its own state whole. A store whose renames are
    not atomic shows a piece file by file.
    """
    context = rows.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    table = folder.rstrip("/").rsplit("/", 1)[0]
    staged, target = path(f"{table}/_staged-{uuid.uuid4().hex}"), path(folder)
    rows.write.parquet(staged.toString())
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target):
        files.delete(staged, True)
        return False
    if not files.rename(staged, target):
        raise OSError(f"cannot publish {folder}")
    return True


def publish_pieces_once(rows: DataFrame, table: str, key: str) -> None:
    """Add ``rows`` to ``table`` with a piece ``key=value`` for each value, unless an earlier attempt already added it.

    As in ``publish_once``, each piece appears whole. Pieces appear in the order of their names.
    """
    context = rows.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    staged = path(f"{table}/_staged-{uuid.uuid4().hex}")
    # Large pieces are written by several tasks, and many small ones by few.
    rows.hint("rebalance", key).write.partitionBy(key).parquet(staged.toString())
    files = staged.getFileSystem(context._jsc.hadoopConfiguration())
    for name in sorted(found.getPath().getName() for found in files.listStatus(staged) if found.isDirectory()):
        target = path(f"{table}/{name}")
        if not files.exists(target) and not files.rename(path(staged, name), target):
            raise OSError(f"cannot publish {target}")
    files.delete(staged, True)
