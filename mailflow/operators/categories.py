"""Category files: the lines ``group,category,number`` that lie beside a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.operators import replies
from mailflow.operators.ingest import one_copy_per_path

CATEGORY_LINE = r"\A[0-9]{1,9},[0-9]{1,9},[0-9]{1,9}\z"


def category_files(archive: DataFrame) -> DataFrame:
    """Per category file: its message's path, its distinct ``(category_group, category)`` pairs and its invalid lines."""
    lines = F.filter(F.split("content", r"[\r\n]+"), lambda line: line != "")
    valid = F.filter(lines, lambda line: line.rlike(CATEGORY_LINE))

    def pair(line):
        part = F.split(line, ",")
        return F.struct(part[0].cast("int").alias("category_group"), part[1].cast("int").alias("category"))

    read = archive.where(F.col("source_path").endswith(".cats")).select(
        "source_path",
        "landed_at",
        F.array_distinct(F.transform(valid, pair)).alias("categories"),
        F.filter(lines, lambda line: ~line.rlike(CATEGORY_LINE)).alias("invalid_lines"),
    )
    current = one_copy_per_path(read, ["categories", "invalid_lines"], F.col("landed_at"), latest=True)
    return current.withColumn("message_path", F.regexp_replace("source_path", r"cats\z", "txt"))


def invalid_category_lines(files: DataFrame) -> DataFrame:
    """Non-empty lines that are not three integers, with their file."""
    return files.select("source_path", F.explode("invalid_lines").alias("line"))


def unmatched_category_files(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Category files without an accepted message beside them."""
    paths = messages.select(F.col("source_path").alias("message_path"))
    return files.join(paths, "message_path", "left_anti").select("source_path")


def category_response_times(files: DataFrame, messages: DataFrame, delivery_rows: DataFrame) -> DataFrame:
    """Per category: messages, their original deliveries, how many were answered and the mean gap to the nearest reply."""
    # With the sides swapped, reply statistics describe originals by their replies.
    stats = replies.reply_stats(delivery_rows.withColumn("is_original", ~F.col("is_original")))
    per_message = stats.groupBy(F.col("source_path").alias("message_path")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("nearest_delta_ms").alias("answered"),
        F.sum(F.col("nearest_delta_ms").cast("decimal(38,0)")).alias("answer_ms"),
    )
    accepted = messages.select(F.col("source_path").alias("message_path"))
    described = files.select("message_path", F.inline("categories")).join(accepted, "message_path")
    none = F.lit(0).cast("long")
    return (
        described.join(per_message, "message_path", "left")
        .groupBy("category_group", "category")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("deliveries"), none).alias("original_deliveries"),
            F.coalesce(F.sum("answered"), none).alias("answered"),
            F.sum("answer_ms").cast("double").alias("answer_ms"),
        )
        .select(
            "category_group",
            "category",
            "messages",
            "original_deliveries",
            "answered",
            F.when(F.col("answered") > 0, F.col("answer_ms") / F.col("answered")).alias("mean_answer_ms"),
        )
    )
