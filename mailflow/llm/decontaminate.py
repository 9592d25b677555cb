"""Finding benchmark questions in documents, also with other numbers, names or units.

Text is reduced to a template: numbers, names and units become typed
placeholders. Whether a capitalised word is a name cannot be told for sure, so
each text has several readings, one of them its plain words. Windows of template words are hash-joined
between benchmark and documents, and each reading is compared with its like. A
document holds a benchmark item if one stretch of it repeats most
of the item's windows in place, and if each value in the item's slots is
replaced by one value throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices

WINDOW_WORDS = 5
SIMILARITY = 0.8
"""Least share of an item's windows that a document must repeat."""
FILTER_BITS = 22
"""The benchmark's windows are sketched in 2^22 bits (512 KB) at any benchmark size."""
NUMBER, NAME, UNIT = 1, 2, 3
"""Template codes of the placeholders; the codes of plain words are larger."""
DIGITS, CAPITAL, FUNCTION, MEASURE = 1 << 33, 1 << 34, 1 << 35, 1 << 36
"""Flags above a word's 33-bit code: a number, written like a name, a function word, a unit."""
READINGS = 3
# Units of measurement and money as they stand after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr ms hz khz mhz ghz w kw mw v kv a pa kpa bar j kj cal kcal "
    "k c f usd eur gbp jpy dollar dollars euro euros pound pounds cent cents meter meters metre metres mile miles inch inches "
    "foot feet gram grams kilogram kilograms liter liters litre litres second seconds minute minutes hour hours day days week "
    "weeks month months year years percent".split()
)
# Words that often start a sentence and are no names.
FUNCTION_WORDS = frozenset(
    "a an the this that these those i you he she it we they my your his her its our their who whom whose what which when where why how "
    "if then else so but and or nor yet as at by for from in into of off on onto out over to under up upon with within without about above "
    "after against along among around before behind below between beyond during since through until while because although though unless "
    "whether is are was were be been do does did has have had can could shall should would must not no all any both each either every few "
    "many more most much neither none one other some such there here also however only once".split()
)
WORD = re.compile(r"[^\W_]+(?:[.,]\d+)*|[.!?:]|\n")
CACHED_WORDS = 200_000


class TemplateWords(dict):
    """Code of each word as it is written: a hash of its lower case with the flags of what it may be; 0 ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        lower = word.lower()
        if word in ".!?:\n":
            code = 0
        else:
            code = crc32(lower.encode()) | 1 << 32
            code |= DIGITS * word[0].isdigit() | CAPITAL * (word[0].isupper() and not word.isupper())
            code |= FUNCTION * (lower in FUNCTION_WORDS) | MEASURE * (lower in UNITS)
        self[word] = code
        return code


def template(text: str, codes: TemplateWords) -> tuple[np.ndarray, list[str]]:
    """Template codes ``[reading, word]`` of a text and the words themselves, sentence marks left out.

    A word after a number is a unit if it is one of ``UNITS``. Words all in
    capitals are no names. In the first reading a capitalised word is a name
    unless it starts a sentence; in the second, unless it is a function word.
    The third has no placeholders and finds copies in any letter case.
    """
    words = WORD.findall(text)
    found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    kept = found != 0
    inside = np.zeros(len(found), bool)
    inside[1:] = kept[:-1]
    number, capital, unit = found & DIGITS != 0, found & CAPITAL != 0, found & MEASURE != 0
    unit[:1] = False
    unit[1:] &= number[:-1]
    read = np.tile(found & (DIGITS - 1), (READINGS, 1))
    read[:2, number] = NUMBER
    read[0, capital & inside] = NAME
    read[1, capital & (found & FUNCTION == 0)] = NAME
    read[:2, unit] = UNIT
    return read[:, kept], [word for word, keep in zip(words, kept.tolist(), strict=True) if keep]


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring codes of each reading; none for a shorter text."""
    places = max(0, codes.shape[1] - width + 1)
    total = np.full((len(codes), places), width, np.uint64)
    for i in range(width):
        total = (total ^ codes[:, i : places + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def _windows(table: DataFrame, key: str, widths: list[int], only: np.ndarray | None) -> DataFrame:
    """``key, window, width, place, readings, slots`` of every window; with ``only``, of those whose bit is set there.

    Without ``only``, a text is cut into windows of the greatest width that it
    fills; with it, into windows of all ``widths``. ``readings`` has a bit for
    each reading that gives this window; ``slots`` holds the window's words at
    placeholders.
    """
    shared = None if only is None else table.sparkSession.sparkContext.broadcast(only)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = TemplateWords()
        for batch in slices(batches, "text"):
            out = []
            for owner, text in zip(batch["owner"], batch["text"], strict=True):
                found, words = template(text, codes)
                for width in widths if shared is not None else [w for w in widths if w <= len(words)][-1:]:
                    hashes = window_hashes(found, width)
                    wanted = np.ones(hashes.shape, bool)
                    if shared is not None:
                        bits = hashes & ((1 << FILTER_BITS) - 1)
                        wanted = (shared.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
                    for place in np.flatnonzero(wanted.any(axis=0)).tolist():
                        readings: dict[int, int] = {}
                        for i, window in enumerate(hashes[:, place].tolist()):
                            # A short window that is nearly all placeholders would match any text.
                            plain = width == widths[-1] or i == READINGS - 1 or (found[i, place : place + width] > UNIT).sum() >= 2
                            if wanted[i, place] and plain:
                                readings[window] = readings.get(window, 0) | 1 << i
                        for window, mask in readings.items():
                            read = found[mask.bit_length() - 1, place : place + width].tolist()
                            slots = [words[place + i].lower() for i, code in enumerate(read) if code <= UNIT]
                            out.append((owner, window, width, place, mask, slots))
            yield pd.DataFrame(out, columns=["owner", "window", "width", "place", "readings", "slots"])

    source = table.where(F.col("text").isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("owner"), F.col("text").cast("string"))
    found = source.mapInPandas(rows, "owner long, window long, width int, place long, readings int, slots array<string>")
    return found.withColumnRenamed("owner", key)


def _replaced_throughout(hits: Iterable[Row]) -> bool:
    """Whether each value in the item's slots has one value in the document."""
    values: dict[str, str] = {}
    return all(values.setdefault(old, new) == new for hit in hits for old, new in zip(hit.item_slots, hit.slots, strict=True))


def _alignments(hits: list[Row]) -> Iterator[dict[int, Row]]:
    """Ways to give each window of an item one place in the document: item place to hit.

    In a run of numbers neighbouring windows look alike, so a window may also
    hit beside its own place. The first way takes the hit in the longest
    unbroken stretch, which spans words that were inserted; the others keep to
    one exact shift.
    """
    shifts: dict[int, dict[int, Row]] = {}
    for hit in hits:
        shifts.setdefault(hit.place - hit.item_place, {})[hit.item_place] = hit
    longest: dict[int, tuple[int, int, int]] = {}
    for shift, line in shifts.items():
        for place in line:
            if place - 1 in line:
                continue
            end = place
            while end in line:
                end += 1
            for i in range(place, end):
                longest[i] = max(longest.get(i, (0, 0, 0)), (end - place, len(line), -shift))
    yield {place: shifts[-shift][place] for place, (_, _, shift) in longest.items()}
    yield from shifts.values()


def repeated_windows(hits: list[Row], least: float) -> tuple[int, int] | None:
    """How many of an item's windows one stretch of a document repeats, and where the item starts there.

    None if no reading repeats ``least`` windows with consistent values.
    """
    best = None
    for reading in range(READINGS):
        for line in _alignments([hit for hit in hits if hit.readings >> reading & 1]):
            if len(line) >= max(least, best[0] + 1 if best else 1) and _replaced_throughout(line.values()):
                first = line[min(line)]
                best = len(line), first.place - first.item_place
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, place`` of each benchmark item found in a document.

    ``similarity`` is the share of the item's windows that the document
    repeats at one shift, give or take a few inserted words; ``place`` is the
    template word where the item starts. Null and empty texts hold and match
    nothing. An item of fewer words than a window is one window of its own
    length, and is found wherever a document has it. Repeated rows count
    once. Without benchmark rows nothing is found.
    """
    items = _windows(benchmark, "item_id", list(range(1, width + 1)), None).distinct()
    widths = sorted({width} | {row.width for row in items.select("width").distinct().collect()})  # at most ``width`` numbers
    sizes = items.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    bits = F.col("window").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int")
    sketch = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    chosen = items.select(bits.alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)  # at most 2^22 numbers
    np.bitwise_or.at(sketch, chosen >> 3, (1 << (chosen & 7)).astype(np.uint8))

    found = _windows(docs, "doc_id", widths, sketch).drop("width")
    theirs = items.select("window", "item_id", F.col("place").alias("item_place"), F.col("readings").alias("item_readings"), F.col("slots").alias("item_slots"))
    # Hits of one item lie in line if document place less item place stays within half a window of a common shift.
    shift = F.floor((F.col("place") - F.col("item_place")) / width)
    hits = found.join(theirs, "window").withColumn("readings", F.col("readings").bitwiseAND(F.col("item_readings"))).where("readings != 0")
    lined_up = (
        hits.withColumn("shift", F.explode(F.array(shift, shift + 1)))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("item_place", "place", "readings", "item_slots", "slots")).alias("hits"))  # bounded by the item's windows and the shifts
    )
    least = F.col("windows") * similarity - 1e-9
    judge = F.udf(repeated_windows, "repeated long, start long", useArrow=False)
    return (
        lined_up.join(sizes, "item_id")
        .where(F.size(F.array_distinct("hits.item_place")) >= least)
        .select("doc_id", "item_id", "windows", judge("hits", least).alias("found"))
        .where("found is not null")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found.repeated") / F.col("windows")).alias("similarity"), F.min("found.start").alias("place"))
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
