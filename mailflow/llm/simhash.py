"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Fingerprints link when they differ in at most ``max_distance`` bits. The 64
bits are dealt into parts so that bits that vary together share a part. If
part thresholds add up to ``max_distance - parts + 1``, two linked
fingerprints are within the threshold of at least one part, so looking up
each part's values within that threshold finds every link. Which thresholds
are cheapest follows from how often part values repeat in the data; dynamic
programming picks them. All work is on distinct fingerprints, so a group of
equal texts counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, table_id, task_id
from mailflow.operators.components import connected_components
from mailflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PART_CHOICES = (2, 3, 4)
WORDS_AT_ONCE = 100_000


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle is one shingle; without words it is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total, votes = 0, np.zeros(64, dtype=np.int64)
    last = max(1, len(words) - shingle_words + 1)
    for start in range(0, last, WORDS_AT_ONCE):
        end = min(last, start + WORDS_AT_ONCE)
        columns = [words[start + i : end + i] for i in range(min(shingle_words, len(words)))]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*columns, strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row; a null text counts as empty."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [text_fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, dtype=np.int64)})

    source = docs.select(task_id("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInPandas(rows, "doc_id long, fingerprint long").select(table_id("doc_id"), "fingerprint")


def bit_groups(prints: DataFrame, parts: int, together: np.ndarray) -> list[list[int]]:
    """Deal the 64 bits into ``parts`` groups of near-equal size, correlated bits together."""
    left, groups = set(range(64)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        rest = sorted(left)
        group = [max(rest, key=lambda b: together[b, rest].sum())]
        while len(group) < size:
            group.append(max((b for b in rest if b not in group), key=lambda b: together[b, group].sum()))
        left -= set(group)
        groups.append(sorted(group))
    return groups


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1)[:, ::-1].astype(np.float64)
            total, rows = total + bits.T @ bits, rows + len(bits)
        cells = [*total.ravel(), float(rows)]
        yield pd.DataFrame({"cell": range(len(cells)), "value": cells})

    sums = prints.select("fingerprint").mapInPandas(partial, "cell int, value double")
    cells = np.zeros(64 * 64 + 1)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():  # 4,097 rows at any size
        cells[cell] = value
    n = max(cells[-1], 1.0)
    joint = cells[:-1].reshape(64, 64) / n
    mean = np.diag(joint)
    spread = np.sqrt(np.outer(mean * (1 - mean), mean * (1 - mean)))
    return np.abs(joint - np.outer(mean, mean)) / np.maximum(spread, 1e-9)


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds from -1 (part not used) that add up to ``total``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for so_far, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, start=-1):
                candidate = (cost + more, [*chosen, threshold])
                key = so_far + threshold
                if key not in reached or candidate[0] < reached[key][0]:
                    reached[key] = candidate
        best = reached
    return best[total]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _flipped(key: Column, flips: list[int]) -> Column:
    return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: key.bitwiseXOR(flip))


def search_plan(prints: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """The bit groups and thresholds with the lowest estimated number of lookups and candidates."""
    together = bit_correlation(prints)
    layouts = {parts: bit_groups(prints, parts, together) for parts in PART_CHOICES if parts <= max_distance + 1}
    masks = [(f"{n}.{i}", _mask(group)) for n, groups in layouts.items() for i, group in enumerate(groups)]
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for n, m in masks]))
    repeats = (
        prints.select(keys.alias("k")).groupBy("k.part", "k.key").count()
        .groupBy("part").agg(F.sum("count").alias("n"), F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    )
    seen = {part: (n, pairs) for part, n, pairs in repeats.collect()}  # one row per part
    plans = []
    for parts, groups in layouts.items():
        costs = []
        for i, group in enumerate(groups):
            n, pairs = seen.get(f"{parts}.{i}", (0, 0.0))
            costs.append([0.0])
            for threshold in range(max_distance + 1):
                lookups = sum(comb(len(group), r) for r in range(threshold + 1))
                costs[i].append(n * (1 + lookups) + pairs + (lookups - 1) * n * n / 2 ** len(group))
        cost, thresholds = allocate(costs, max_distance - parts + 1)
        plans.append((cost, list(zip(groups, thresholds, strict=True))))
    return min(plans, key=lambda plan: plan[0])[1]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: classes of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``prints`` holds ``fingerprint, class_id`` with each fingerprint once.
    """
    index, probes = [], []
    for part, (group, threshold) in enumerate(search_plan(prints, max_distance)):
        if threshold < 0:
            continue
        key = F.col("fingerprint").bitwiseAND(F.lit(_mask(group)))
        flips = [_mask(bits) for r in range(threshold + 1) for bits in combinations(group, r)]
        near = F.explode(_flipped(key, flips))
        index.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probes.append(prints.select(F.lit(part).alias("part"), near.alias("key"), F.col("fingerprint").alias("p"), F.col("class_id").alias("a")))
    stored = prints.select(F.explode(F.array(*index)).alias("k"), F.col("fingerprint").alias("q"), F.col("class_id").alias("b")).select("k.*", "q", "b")
    probed = probes[0]
    for more in probes[1:]:
        probed = probed.unionByName(more)
    close = F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_distance
    same_key = (probed["part"] == stored["part"]) & (probed["key"] == stored["key"])
    return probed.join(stored, same_key & (F.col("p") < F.col("q")) & close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) ``, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts share the zero fingerprint and link like any other. Rows with
    equal ``doc_id`` are kept and judged by their own texts; other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")))
    parts = connected_components(fingerprint_links(classes.where("class_id is not null"), max_distance), "a", "b")
    reached = classes.join(parts.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "fingerprint", F.coalesce("component", "class_id").alias("component_id")
    )
    return prints.join(reached, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
