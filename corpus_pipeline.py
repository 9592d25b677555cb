"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, with the columns of ``documents``; the
last one returns packed sequences. ``run`` writes each step's result to the
shared folder and reads it back for the next, so a lost executor costs a part
of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.decontaminate import benchmark_leaks
from mailflow.llm.language import UNKNOWN, identify_languages, learn_languages
from mailflow.llm.packing import RANK_FILE, pack_documents
from mailflow.llm.repeats import remove_repeats
from mailflow.llm.simhash import near_duplicate_groups
from mailflow.llm.tables import DOCUMENT_COLUMNS, read_table, tokenizer_file
from mailflow.session import shared_dir


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not listed; rows without an id stay."""
    return docs.join(doc_ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or without a letter in it. A missing ``lang`` takes the predicted one, ``und`` if no language could be learned."""
    named = identify_languages(docs, learn_languages(docs), carry=("text", "lang", "source", "n_chars"))
    known = named.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id, and one row of it if it was loaded several times."""
    kept = _without(docs, near_duplicate_groups(docs).where("doc_id != component_id"))
    return kept.withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"]).select(*DOCUMENT_COLUMNS)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that occur earlier, in whole characters, and drop documents of which nothing is left."""
    cut = remove_repeats(docs, whole_characters=True, carry=("lang", "source"))
    texts = cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.char_length("text").cast("long"))
    return texts.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(*DOCUMENT_COLUMNS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file(RANK_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", remove_repeated_text),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = shared_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
