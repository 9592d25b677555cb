"""Dealing documents into shards that all match the mixture of sources.

Rows are shuffled by a seeded hash within their source and get a fractional
rank there, from just above 0 to just below 1. Sorting all rows by that rank
interleaves the sources in proportion, so any cut of the sorted rows has the
mixture of the whole. Cuts at equal row counts give shards whose counts
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table

SHARDS = 40
SEED = 17
ROW_OVERHEAD = 16
"""Bytes a row costs beside its text."""
BUCKETS = 4096
"""Slices of the hash range and of the rank range that are sorted apart."""


def _numbered(rows: DataFrame, groups: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number rows from 0 within ``groups``, in the order of bucket, then ``order``.

    A group may hold most of the rows, so each of its buckets is sorted
    alone; the counts of the buckets before it, a small table, are added.
    """
    counts = rows.groupBy(*groups, bucket).agg(F.count("*").alias("in_bucket"))
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, bucket, F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(*order)) - 1
    return rows.withColumn("place", place).join(offsets, [*groups, bucket]).withColumn(name, F.col("place") + F.col("before")).drop("place", "before", bucket)


def interleave_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``doc_id, size, text_crc32, source, shard, slot`` of every row.

    ``slot`` counts from 0 without gaps in each shard. A null text has no
    bytes. Rows without a source are a source of their own. Repeated rows are
    dealt like any others, and which of two equal rows comes first makes no
    difference to the result. An empty table gives an empty result.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        shuffled.alias("draw"),
        F.shiftrightunsigned(shuffled, 52).cast("int").alias("slice"),
    )
    ties = [F.col("draw"), F.col("doc_id")]
    ranked = _numbered(rows, ["stratum"], "slice", ties, "rank")
    totals = rows.groupBy("stratum").agg(F.count("*").alias("in_stratum"))
    share = (F.col("rank") + 0.5) / F.col("in_stratum")
    placed = ranked.join(totals, "stratum").withColumn("share", share).withColumn("slice", F.floor(F.col("share") * BUCKETS).cast("int"))
    everything = placed.withColumn("all", F.lit(0))
    ordered = _numbered(everything, ["all"], "slice", [F.col("share"), F.xxhash64("stratum"), F.col("stratum"), *ties], "position")
    total = rows.groupBy().agg(F.count("*").alias("rows"))
    shard = F.expr(f"position * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    source = F.when(F.col("stratum") != "", F.expr("substring(stratum, 2)"))
    return (
        ordered.join(F.broadcast(total))  # one row
        .withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", source.alias("source"), F.col("shard").cast("int"), (F.col("position") - first).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    dealt = interleave_into_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
