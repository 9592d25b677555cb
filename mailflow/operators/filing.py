"""Suggesting a category for messages that nobody has filed, learned from those that are.

A message goes where its single most telling word points. One strong word
decides alike in a short note and in a message of 20,000 words, where the sum
over thousands of words would mostly be chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.operators.ingest import accepted, one_copy_per_path, parse_files
from mailflow.session import materialize
from mailflow.sources.archive import is_scanned

PAIR = ("category_group", "category")
# A word counts as if it had been seen in this many more messages of average filing,
# so that a few chance occurrences prove little.
DOUBT = 10
# One in so many filed messages tests the suggestions and is not learned from.
HELD_OUT = 5


def words_of(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))


def message_words(archive: DataFrame) -> DataFrame:
    """``source_path, words`` of the accepted messages, body included."""
    files = archive.where(is_scanned(F.col("source_path"))).withColumn("words", words_of(F.col("content")))
    parsed = parse_files(files, passthrough=["landed_at", "words"])
    return accepted(one_copy_per_path(parsed, ["words", "reason"], F.col("landed_at"), latest=True)).select("source_path", "words")


def telling_words(filed: DataFrame) -> DataFrame:
    """``word, strength_rank`` and ``PAIR``: the category each word speaks for most, and its place among all words by strength.

    ``filed`` has a row for each message and category (``words`` and ``PAIR``).
    The strength is the logarithm of how much the word raises the odds of the
    category over its usual odds. Ranks differ between words and grow with the
    strength, then with the category.
    """
    sizes = filed.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("messages"))
    total = sizes.agg(F.sum("messages")).first()[0] or 0
    usual = sizes.select(*PAIR, ((F.col("messages") + 0.5) / (total + 1)).alias("usual"))
    with_word = filed.select(*PAIR, F.explode("words").alias("word")).groupBy("word", *PAIR).agg(F.count(F.lit(1)).alias("n"))
    everywhere = with_word.groupBy("word").agg(F.sum("n").alias("n_all"))
    odds = (F.col("n") + DOUBT * F.col("usual")) / (F.col("n_all") - F.col("n") + DOUBT * (1 - F.col("usual")))
    strength = F.log(odds * (1 - F.col("usual")) / F.col("usual"))
    clues = with_word.join(everywhere, "word").join(usual, [*PAIR])
    told = clues.groupBy("word").agg(F.max(F.struct(strength.alias("strength"), *PAIR)).alias("clue"))
    ranked = told.orderBy("clue", "word").select("word", F.monotonically_increasing_id().alias("strength_rank"), *(f"clue.{c}" for c in PAIR))
    return materialize(ranked)  # Computed again, ranks could differ.


def commonest_category(filed: DataFrame) -> tuple[int, int] | None:
    """The category with most filed messages, the smallest of several; none if nothing is filed."""
    top = filed.groupBy(*PAIR).count().orderBy(F.desc("count"), *PAIR).first()
    return top and (top.category_group, top.category)


def suggest_categories(messages: DataFrame, filed: DataFrame) -> DataFrame:
    """``source_path`` and the suggested ``PAIR`` of each message (``source_path, words``); no rows if nothing is filed.

    Messages without a known word get the commonest category.
    """
    common = commonest_category(filed)
    if common is None:
        return messages.where(F.lit(False)).select("source_path", *(F.lit(0).alias(c) for c in PAIR))
    words = messages.select("source_path", F.explode_outer("words").alias("word"))
    # Picked by a number, the best word so far is all that a task holds of a message; structs would have all its words sorted.
    best = (F.coalesce(F.max_by(c, "strength_rank"), F.lit(value)).alias(c) for c, value in zip(PAIR, common, strict=True))
    return words.join(telling_words(filed), "word", "left").groupBy("source_path").agg(*best)


def suggestion_accuracy(filed: DataFrame) -> DataFrame:
    """One row: ``tested`` filed messages kept out of learning, the share of them whose suggestion is right, and that of always naming the commonest category."""
    kept_out = F.crc32("source_path") % HELD_OUT == 0
    learned, tested = filed.where(~kept_out), filed.where(kept_out)
    common = commonest_category(learned) or (None, None)
    right = tested.groupBy("source_path").agg(
        F.collect_set(F.struct(*PAIR)).alias("pairs"),
        F.max(F.coalesce(F.struct(*PAIR) == F.struct(*(F.lit(v).cast("int").alias(c) for c, v in zip(PAIR, common, strict=True))), F.lit(False))).alias("is_common"),
    )
    suggested = suggest_categories(tested.dropDuplicates(["source_path"]).select("source_path", "words"), learned)
    return right.join(suggested, "source_path", "left").agg(
        F.count(F.lit(1)).alias("tested"),
        F.avg(F.coalesce(F.array_contains("pairs", F.struct(*PAIR)), F.lit(False)).cast("int")).alias("accuracy"),
        F.avg(F.col("is_common").cast("int")).alias("commonest_accuracy"),
    )
