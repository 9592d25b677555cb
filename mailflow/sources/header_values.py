"""Single raw header values, as they follow the header name."""

from pyspark.sql import DataFrame, SparkSession

HEADER_VALUES_SCHEMA = "value_id bigint, field string, value string"


def read_header_values(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``value_id, field, value`` table stored as parquet at ``path``."""
    return spark.read.schema(HEADER_VALUES_SCHEMA).parquet(path)
