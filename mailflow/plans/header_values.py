"""Jobs over single raw header values: the parsing rules one field at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.functions import address_list, drop_line_breaks, send_time, strip_controls, subject_class
from mailflow.plans.tables import header_values


def _field(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return header_values(spark, tables_dir).where(F.col("field").isin(*fields))


def message_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date values read into a UTC send instant and the day written in the header."""
    parsed = _field(spark, tables_dir, "date").select("value_id", send_time(F.col("value")).alias("t"))
    return parsed.select("value_id", "t.created_at", "t.local_date")


def sender_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From values read into the sender as the archive keeps it."""
    return _field(spark, tables_dir, "from").select(
        "value_id", strip_controls(drop_line_breaks(F.col("value"))).alias("sender")
    )


def address_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """To, Cc and Bcc values read into sorted distinct address arrays."""
    return _field(spark, tables_dir, "to", "cc", "bcc").select(
        "value_id", "field", address_list(F.col("value")).alias("addresses")
    )


def subject_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject values read into a thread key and the original/reply flag."""
    parsed = _field(spark, tables_dir, "subject").select("value_id", subject_class(F.col("value")).alias("s"))
    return parsed.select("value_id", "s.subject", "s.is_original")
