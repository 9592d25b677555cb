"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton of labelled text answers which strings
occur in it. A document is cut from left to right into the longest phrases
that occur in that text; related text gives long phrases, so the language
that needs the fewest phrases, normalised by the logarithm of its text's
length, wins.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table, slices

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 32
"""Labelled documents per language that the automata learn from, each with its whole text."""
SHORT_TEXT = 1_500
"""Bytes up to which a labelled text is preferred, as an automaton takes hundreds of times the size of its text."""
BLOCK = 256
"""Symbols after which a parse starts afresh, so that blocks can be parsed side by side."""


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions ``[state, symbol]`` of the suffix automaton of a sequence; -1 where none."""
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for symbol in symbols:
        state = len(moves)
        links.append(0), lengths.append(lengths[last] + 1), moves.append({})
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at != -1:
            target = moves[at][symbol]
            if lengths[at] + 1 == lengths[target]:
                links[state] = target
            else:
                clone = len(moves)
                links.append(links[target]), lengths.append(lengths[at] + 1), moves.append(dict(moves[target]))
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = links[at]
                links[target] = links[state] = clone
        last = state
    table = np.full((len(moves), alphabet), -1, dtype=np.int64)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def phrase_table(symbols: list[int], alphabet: int) -> np.ndarray:
    """A flat table that walks a text and tells where phrases begin.

    The entry at ``row + symbol`` is ``2 * next row``, plus 1 if this symbol
    begins a phrase. The last symbol of the alphabet is padding,
    which changes nothing.
    """
    found = suffix_automaton(symbols, alphabet)
    begins = found < 0
    begins[0] = True
    restart = np.where(found[0] < 0, 0, found[0])
    target = np.where(found < 0, restart, found)
    target[:, -1], begins[:, -1] = np.arange(len(found)), False
    return (target * alphabet * 2 + begins).astype(np.int32).ravel()


class LanguageModel:
    """Phrase tables of all languages over one alphabet of byte classes."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        plain = np.zeros(256, dtype=np.int64)
        plain[ord("a") : ord("z") + 1] = plain[ord("A") : ord("Z") + 1] = np.arange(1, 27)
        high = sorted({b for text in samples.values() for b in text if b >= 0x80})
        plain[0x80:] = 27
        plain[high] = 28 + np.arange(len(high))
        self.alphabet = 28 + len(high) + 1
        self.symbol = plain.astype(np.int32)
        squeezed = {name: self.symbols(np.frombuffer(text, np.uint8))[0] for name, text in samples.items()}
        self.tables = [phrase_table(squeezed[name].tolist(), self.alphabet) for name in self.languages]
        self.bits = np.array([log2(len(squeezed[name]) + 2) for name in self.languages])

    def symbols(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of bytes, runs of other characters squeezed to one, and which bytes were kept."""
        symbols = self.symbol[raw]
        kept = symbols != 0
        kept[1:] |= symbols[:-1] != 0
        return symbols[kept], kept

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Normalised phrase counts ``[text, language]``; every text is parsed whole."""
        sizes = np.array([len(text) for text in texts], dtype=np.int64)
        ends = np.cumsum(sizes)
        symbols, kept = self.symbols(np.frombuffer(b"".join(texts), np.uint8))
        upto = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])
        starts, sizes = upto[ends - sizes], upto[ends] - upto[ends - sizes]
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        grid = np.full(int(blocks.sum()) * BLOCK, self.alphabet - 1, dtype=np.int32)
        grid[np.arange(len(symbols)) + np.repeat(first * BLOCK - starts, sizes)] = symbols
        columns = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
        owner = np.repeat(np.arange(len(texts)), blocks)
        counts = np.empty((len(texts), len(self.tables)))
        for i, table in enumerate(self.tables):
            row = np.zeros(columns.shape[1], dtype=np.int32)
            begun = np.zeros(columns.shape[1], dtype=np.int32)
            for column in columns:
                step = table[row + column]
                begun += step & 1
                row = step >> 1
            counts[:, i] = np.bincount(owner, begun, len(texts)) * self.bits[i]
        return counts


def is_held_out(doc_id: Column) -> Column:
    """Documents that are never learned from, so that accuracy can be measured on them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit the automata on a bounded sample of labelled rows.

    Per language, each of ``SAMPLE_DOCUMENTS`` buckets gives the document with
    the smallest hash, one of up to ``SHORT_TEXT`` bytes if it has any. So the
    rows that reach the driver are bounded by the number of languages.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(is_held_out(F.col("doc_id")), F.lit(True)))
    order = F.xxhash64("doc_id")
    preferred = F.struct(F.octet_length("text") > SHORT_TEXT, order)
    chosen = labelled.groupBy("lang", F.pmod(order, F.lit(SAMPLE_DOCUMENTS)).alias("bucket")).agg(F.min_by("doc_id", preferred).alias("id"))
    ids = [row.id for row in chosen.select("id").collect()]
    text = F.col("text").cast("binary")
    samples: dict[str, list[bytes]] = {}
    if ids:
        for lang, _, whole in sorted(labelled.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", text).distinct().collect()):
            samples.setdefault(lang, []).append(bytes(whole))
    return LanguageModel({lang: b"\n".join(texts) for lang, texts in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang_pred, score`` and the ``carry`` columns of every row of ``docs``, from the text alone.

    A null text and a text without a letter give ``und`` with score 0, as does
    every text if no language was learned. The score is the share of phrases
    that the best language saves against the second best. Equal counts go to
    the language that sorts first. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series, readable: pd.Series) -> pd.DataFrame:
        known = shared.value
        result = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=text.index)
        if not known.languages:
            return result
        for piece in slices([text[readable].to_frame("text")], "text", 1_000_000):
            if len(piece):
                counts = known.phrases(list(piece["text"]))
                ranked = np.sort(counts, axis=1)
                score = 1 - ranked[:, 0] / ranked[:, 1] if counts.shape[1] > 1 else np.ones(len(counts))
                result.loc[piece.index, "lang_pred"] = np.array(known.languages, dtype=object)[counts.argmin(axis=1)]
                result.loc[piece.index, "score"] = score
        return result

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Marked so that a later filter on the result does not run the parse a second time.
    found = predict.asNondeterministic()(F.col("text").cast("binary"), readable)
    return docs.select(F.col("doc_id").cast("long"), found.alias("found"), *carry).select("doc_id", "found.*", *carry)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the document was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = identify_languages(docs, learn_languages(docs))
    return predicted.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
