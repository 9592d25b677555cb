"""Reading the text tables, and shared helpers for batch functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.session import shared_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

NO_ID = -(2**63)
"""Stands for a null id inside tasks, where a null would turn all ids of a batch into rounded decimals."""


def task_id(name: str) -> Column:
    """An id column as a batch function should get it: a long, with ``NO_ID`` for null."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def table_id(name: str) -> Column:
    """An id column that went through ``task_id``, with its nulls back."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table to the shared folder and read back: its lineage ends there, and its columns are compressed."""
    folder = shared_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def stored_in_parts(spark: SparkSession, part: Callable[[int], DataFrame], parts: int, name: str) -> DataFrame:
    """``part(0)``, ``part(1)`` and so on, computed one after another and stored as one table.

    With ``shuffle_files_freed``, only one part's shuffles take disk at a time.
    """
    folder = shared_dir(spark, name)
    for i in range(parts):
        part(i).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each table as soon as it is written, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(batches: Iterable[pd.DataFrame], column: str, most: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The same rows in pieces of about ``most`` characters of ``column``.

    A batch holds a fixed number of rows, so its texts may be of any total
    size; working memory stays bounded when a function handles one piece at a
    time. A single longer text makes a piece of its own.
    """
    for batch in batches:
        sizes = batch[column].str.len().fillna(0).astype("int64")
        piece = (sizes.cumsum() - sizes) // most
        if len(batch) == 0 or piece.iloc[-1] == 0:
            yield batch
            continue
        for _, rows in batch.groupby(piece.to_numpy(), sort=True):
            yield rows


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
