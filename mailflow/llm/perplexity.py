"""Text quality by the perplexity of a Kneser-Ney model of trusted text.

One interpolated modified Kneser-Ney model of word n-grams per language is
trained on documents labelled as good. It is a table that grows with that
text, so neither the driver nor any task holds it: counts, contexts and
probabilities are joined by n-gram.

The logarithm of an interpolated probability is a sum over the orders: each
context adds the logarithm of its share for lower orders, and each n-gram seen
in trusted text adds what it gains over them. So every n-gram has one weight,
unseen ones weigh nothing, and a document's score is the sum of the weights of
its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, shuffle_files_freed, slices, stored, stored_in_parts, table_id, task_id
from mailflow.session import shared_dir

ORDER = 2
HIGH_QUANTILE = 0.999
CALIBRATION = 5
"""One in so many trusted documents sets the bound of its language and is not trained on."""

COUNT_PARTS, PARTS = 2, 4
"""N-grams are counted in so many parts, and weighed and scored in so many, one after another: each takes that much less disk."""
BUCKETS, BUCKET_GRAMS = 32, 4_000_000
"""The least number of buckets that n-grams are dealt into, and about how many n-grams of the model one bucket may hold."""
PACKED = "bucket int, asks boolean, grams binary, weights binary, model int, doc_ids binary, times binary, texts binary, words binary"
"""Columns in which weights and questions travel to their bucket."""

MARKS = ".,;:!?()\""
"""Marks that are words of their own; any other stays part of its word."""
START, END = "<s>", "</s>"


def words_of(text: str) -> list[str]:
    text = text.lower()
    for mark in MARKS:
        text = text.replace(mark, f" {mark} ")
    return text.split()


def ngrams(texts: list[str], salt: str, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which text each symbol belongs to, and for each order from 0 the key of the n-gram that ends there.

    A text is ``order - 1`` (at least one) start symbols, its words in lower
    case and an end symbol. Keys are 64-bit hashes that depend on ``salt``; those of n-grams
    that begin before the text are meaningless, and so are all for start symbols but the last.
    """
    lead = [START] * max(1, order - 1)
    words = [lead + words_of(text) + [END] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    codes, distinct = pd.factorize(np.array([word for text in words for word in text], dtype=object))
    single = pd.util.hash_array(distinct, categorize=False)[codes]
    # The space keeps the salt apart from all words: "en" is a word too, and equal hashes would cancel out.
    base = pd.util.hash_array(np.array([f" {salt}"], dtype=object), categorize=False)[0]
    keys = [np.full(len(single), base)]
    for _ in range(order):
        mixed = (np.roll(keys[-1], 1) ^ single) * np.uint64(0x9E3779B97F4A7C15)
        keys.append(mixed ^ (mixed >> np.uint64(29)))
    return owner, keys


def count_ngrams(trusted: DataFrame, order: int, part: int = 0, parts: int = 1) -> DataFrame:
    """``lang, size, gram, context, suffix, n`` of the n-grams of ``trusted`` (``lang, text``), of all sizes up to ``order``.

    With ``parts``, only those n-grams whose key leaves the remainder ``part``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            for lang, rows in batch.groupby("lang"):
                owner, keys = ngrams(list(rows["text"]), lang, order)
                lead = max(1, order - 1)
                at = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner) >= lead)
                for size in range(1, order + 1):
                    mine = at[keys[size][at] % np.uint64(parts) == part]
                    _, first, n = np.unique(keys[size][mine], return_index=True, return_counts=True)
                    place = mine[first]
                    columns = {"gram": keys[size][place], "context": keys[size - 1][place - 1], "suffix": keys[size - 1][place]}
                    yield pd.DataFrame({"lang": lang, "size": size} | {k: v.view(np.int64) for k, v in columns.items()} | {"n": n})

    rows = trusted.mapInPandas(count, "lang string, size int, gram long, context long, suffix long, n long")
    return rows.groupBy("lang", "size", "gram", "context", "suffix").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """``gram, weight``: the natural logarithms that n-grams and contexts add to the score of a text.

    Below the highest order an n-gram counts in how many different contexts it
    occurs. The discounts for one, two, and three or more occurrences follow
    from the counts of counts of each language and order. Contexts and shorter
    n-grams are stored, so Spark knows their size: while they are small, the
    many n-grams of the highest order are joined without a shuffle.
    """
    level = lambda size: counts.where(F.col("size") == size)
    # The order below single words gives every word known to the language the same chance, and one more to unknown words.
    lower = level(1).groupBy("lang", F.col("suffix").alias("gram")).agg((1 / (F.count("*") + 1)).alias("chance"))
    weights = lower.select("gram", F.log("chance").alias("weight"))
    for size in range(1, order + 1):
        grams = level(size)
        if size < order:
            extended = level(size + 1).groupBy(F.col("suffix").alias("gram")).agg(F.count("*").alias("n"))
            grams = grams.drop("n").join(extended, "gram")
        # One row per language.
        tally = grams.groupBy("lang").agg(*(F.greatest(F.count_if(F.col("n") == i), F.lit(1)).alias(f"n{i}") for i in (1, 2, 3, 4)))
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        cut = lambda i: F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")))
        discounts = tally.select("lang", *(cut(i).alias(f"d{i}") for i in (1, 2, 3)))
        taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = grams.join(F.broadcast(discounts), "lang").select("lang", "gram", "context", "suffix", "n", taken.alias("taken"))
        contexts = stored(grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("share")), "contexts")
        below = lower.select(F.col("gram").alias("suffix"), F.col("chance").alias("below"))

        def chances(part: int, parts: int, grams: DataFrame = grams, contexts: DataFrame = contexts, below: DataFrame = below) -> DataFrame:
            mine = grams.where(F.pmod("gram", F.lit(parts)) == part)
            joined = mine.join(contexts, "context").join(below, "suffix").withColumn("below", F.col("share") * F.col("below"))
            return joined.select("lang", "gram", "below", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("below")).alias("chance"))

        weights = weights.unionByName(contexts.select(F.col("context").alias("gram"), F.log("share").alias("weight")))
        gain = F.log(F.col("chance") / F.col("below"))
        if size < order:
            lower = stored(chances(0, 1), "chances")
            weights = weights.unionByName(lower.select("gram", gain.alias("weight")))
    # N-grams of the highest order are no contexts, so each has one weight already.
    gains = stored_in_parts(counts.sparkSession, lambda i: chances(i, PARTS).select("gram", gain.cast("float").alias("weight")), PARTS, "gains")
    return stored(weights.groupBy("gram").agg(F.sum("weight").cast("float").alias("weight")), "weights").unionByName(gains)


def pack(keys: np.ndarray) -> bytes:
    """Keys of 48 bits in six bytes each."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


def cut_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys of 48 bits, and the end."""
    return np.searchsorted(keys, np.array([(i << 48) // buckets for i in range(buckets + 1)], np.uint64))


def perplexities(docs: DataFrame, weights: DataFrame, languages: list[str], order: int) -> DataFrame:
    """``doc_id, lang, perplexity, words`` of documents (``doc_id, lang, text``); the perplexity is per word.

    Rows with equal ids and languages are taken together, as one text; of several
    languages the one that fits best counts.
    Documents without a language, or in one without a model, take the model
    that suits them best, which ``lang`` names. Texts without words have no
    perplexity.

    N-grams meet their weights in buckets. The texts of a slice ask each bucket
    once for every different n-gram, and get back one sum for each text.
    """
    buckets = max(BUCKETS, weights.count() // BUCKET_GRAMS)
    short = np.uint64(16)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece.iloc[i : i + 2**16] for piece in slices(batches, "text") for i in range(0, len(piece), 2**16))
        for piece in pieces:
            for model, rows in piece.groupby("model"):
                owner, keys = ngrams(list(rows["text"].fillna("")), languages[model] if languages else "", order)
                left = np.searchsorted(owner, np.arange(len(rows) + 1))
                lead = max(1, order - 1)
                # The end counts as a word, but not alone.
                words = np.diff(left) - lead
                words[words == 1] = 0
                inside = np.arange(len(owner)) - left[owner]
                # The last start symbol is a context, but no word of the text.
                at = [inside >= (lead - 1 if size < order else lead) for size in range(1, order + 1)]
                # The first 48 bits tell the n-gram, the others its text: one sort groups both.
                both = np.concatenate([keys[size][places] >> short << short | owner[places].astype(np.uint64) for size, places in enumerate(at, 1)])
                both.sort()
                grams, texts = both >> short, both.astype(np.uint16)
                first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
                times = np.diff(first, append=len(grams)).astype(np.uint32)
                cuts, grams = cut_buckets(grams, buckets), grams[first]
                firsts = np.searchsorted(first, cuts)
                # Every word has the chance of an unknown one as its base.
                base = keys[0][:1] >> short
                asked = [{"bucket": np.searchsorted(cut_buckets(base, buckets), 1) - 1, "grams": pack(base), "words": words.astype(np.uint32).tobytes()}]
                for i in np.flatnonzero(np.diff(cuts)):
                    own = slice(firsts[i], firsts[i + 1])
                    asked.append({"bucket": i, "grams": pack(grams[own]), "times": times[own].tobytes(), "texts": texts[cuts[i] : cuts[i + 1]].tobytes()})
                ids = rows["doc_id"].to_numpy("int64").tobytes()
                yield pd.DataFrame(asked, columns=columns).assign(asks=True, model=model, doc_ids=ids)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["gram"].to_numpy("int64").view(np.uint64) >> short
            order = np.argsort(keys)
            keys, weight = keys[order], batch["weight"].to_numpy("float32")[order]
            cuts = cut_buckets(keys, buckets)
            dealt = [{"bucket": i, "grams": pack(keys[a:b]), "weights": weight[a:b].tobytes()} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pd.DataFrame(dealt, columns=columns).assign(asks=False, model=0)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All weights of a partition come before its questions. The last weight stands for unseen n-grams.
        grams, weights, known = [], [], None
        for batch in batches:
            for row in batch.itertuples():
                if not row.asks:
                    grams.append(unpack(row.grams))
                    weights.append(np.frombuffer(row.weights, np.float32))
                    continue
                if known is None:
                    known = np.concatenate([*grams, np.array([2**64 - 1], np.uint64)])
                    place = np.argsort(known)
                    known, weight = known[place], np.concatenate([*weights, np.zeros(1, np.float32)])[place]
                    grams, weights = [], []
                asked, ids = unpack(row.grams), np.frombuffer(row.doc_ids, np.int64)
                at = np.searchsorted(known, asked)
                gains = np.where(known[at] == asked, weight[at], 0).astype("float64")
                if row.words is not None:
                    words = np.frombuffer(row.words, np.uint32)
                    scores = gains[0] * words
                else:
                    words, texts = 0, np.frombuffer(row.texts, np.uint16)
                    scores = np.bincount(texts, np.repeat(gains, np.frombuffer(row.times, np.uint32)), len(ids))
                yield pd.DataFrame({"doc_id": ids, "model": row.model, "score": scores, "words": words})

    columns = [column.split()[0] for column in PACKED.split(", ")]
    own = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")).cast("int") - 1
    every = F.array(*map(F.lit, range(max(1, len(languages)))))
    asked = docs.select(task_id("doc_id"), F.explode(F.when(own >= 0, F.array(own)).otherwise(every)).alias("model"), "text")
    met = asked.mapInPandas(ask, PACKED).unionByName(weights.mapInPandas(deal, PACKED))
    scores = met.repartition("bucket").sortWithinPartitions("asks").mapInPandas(answer, "doc_id long, model int, score double, words long")
    scores = scores.groupBy("doc_id", "model").agg(F.sum("score").alias("score"), F.sum("words").alias("words"))
    perplexity = F.when(F.col("words") > 0, F.exp(-F.col("score") / F.col("words")))
    best = scores.groupBy("doc_id").agg(F.min_by("model", perplexity).alias("model"), F.min(perplexity).alias("perplexity"), F.max("words").alias("words"))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    return best.select(table_id("doc_id"), F.get(names, "model").alias("lang"), "perplexity", "words")


def judge_quality(docs: DataFrame, labels: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, lang, perplexity, words, high, keep``, a row for each id of ``docs``.

    Trusted are documents that ``labels`` (``doc_id, quality, toxic``) marks
    as good and not toxic. ``high`` is the largest perplexity of kept
    documents: a quantile of trusted documents that the model has not seen.
    Texts without words (null and empty ones too) are not kept. Where no
    trusted text tells a bound, every text with words is kept.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    trusted = texts.where("text is not null and lang is not null").join(good.hint("shuffle_hash"), "doc_id", "left_semi")
    held_out = F.crc32(F.col("doc_id").cast("string")) % CALIBRATION == 0
    spark = docs.sparkSession
    with shuffle_files_freed(spark):
        made = shared_dir(spark, "ngrams")
        trusted.where(~held_out).select("lang", "text").write.parquet(f"{made}/texts")
        taught = spark.read.parquet(f"{made}/texts")
        for i in range(COUNT_PARTS):
            count_ngrams(taught, order, i, COUNT_PARTS).write.mode("append").parquet(f"{made}/counts")
        counts = spark.read.parquet(f"{made}/counts")
        # One row per language.
        languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
        weights = kneser_ney(counts, order)
        # The weights are stored, so an empty table takes the place of texts and counts.
        spark.range(0).write.mode("overwrite").parquet(made)
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
        scored = stored_in_parts(spark, lambda i: perplexities(texts.where(part == i), weights, languages, order), PARTS, "perplexities")
    bounds = (
        scored.where(held_out)
        .join(good, "doc_id", "left_semi")
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", HIGH_QUANTILE, 10_000).alias("high"))
    )
    keep = (F.col("words") > 0) & F.coalesce(F.col("perplexity") <= F.col("high"), F.lit(True))
    return scored.join(F.broadcast(bounds), "lang", "left").select("doc_id", "lang", "perplexity", "words", "high", keep.alias("keep"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that pass the quality test, with their perplexity and its bound."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.where("keep").drop("keep")
