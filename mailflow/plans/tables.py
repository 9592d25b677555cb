"""Where the raw tables live inside a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from mailflow.sources import read_archive, read_feed, read_header_values


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "mail_files"))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "mail_feed"))


def header_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_header_values(spark, table_path(tables_dir, "header_values"))
