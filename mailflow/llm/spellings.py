"""Grouping the spelling variants of words by blocked Gram matrices.

Two words one edit apart have letter counts at a squared distance of at most
two, and lengths at most one apart. Words are therefore dealt into blocks by
their length and their number of letters from a few letter classes; an edit
leads to the same block or to one of a few neighbouring ones. In each block a
matrix product of letter counts gives all squared distances at once, and only
pairs at most two apart have their edits checked. A word's near words are
added up where they are found, so no table of pairs is ever written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm.tables import slices
from mailflow.session import materialize

LETTERS = "[a-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_USES = 3
CROWDED = 20_000
"""Words of one block that are compared in one piece; a larger block is split."""
CELLS_AT_ONCE = 4_000_000
NEAR_SCHEMA = "word string, n long, n_near long, near_n long, near string"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n``: runs of Latin letters after lower-casing A-Z, with their number of uses in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = re.compile(LETTERS)
        for batch in slices(batches, "text", 20_000_000):
            uses: Counter[str] = Counter()
            for text in batch["text"]:
                uses.update(words.findall(text.encode().lower().decode()))
            kept = [(word, n) for word, n in uses.items() if len(word) >= least_letters]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counted = docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def letter_classes(words: DataFrame) -> list[str]:
    """Deal the letters in use into classes of near-equal weight.

    More words get more classes, so that blocks stay small: six for a million
    words, ten for a thousand million.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    rows = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()  # one row per letter of the alphabet
    classes = [["", 0] for _ in range(max(2, round(np.log2(words.count() + 2) / 3.2)))]
    for letter, uses in rows:
        lightest = min(classes, key=lambda c: c[1])
        lightest[0] += letter
        lightest[1] += uses
    return [letters for letters, _ in classes if letters]


def _letter_cells(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every letter of every word: the word's place, and the letter's code point."""
    lengths = np.fromiter((len(w) for w in words), np.int64, len(words))
    return np.repeat(np.arange(len(words)), lengths), np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def block_rows(words: DataFrame, classes: list[str]) -> DataFrame:
    """Every word once at home in its block, and as a guest in the blocks that one edit leads to.

    Of two neighbouring blocks only one gets the other's words, so each pair
    of words meets once.
    """
    edits = [tuple(int(i == j) for i in range(len(classes))) for j in range(len(classes))]  # one letter more
    edits += [tuple((i == a) - (i == b) for i in range(len(classes))) for a, b in combinations(range(len(classes)), 2)]  # one replaced
    moves = np.array([(0,) * len(classes), *edits], dtype=np.int32)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = np.zeros(0x110000, dtype=np.int64)
        for i, letters in enumerate(classes):
            ranks[[ord(c) for c in letters]] = i
        for batch in slices(batches, "word"):
            words = batch["word"].to_numpy(object)
            rows, codes = _letter_cells(words)
            counts = np.bincount(rows * len(classes) + ranks[codes], minlength=len(words) * len(classes))
            blocks = (counts.reshape(-1, 1, len(classes)) + moves).astype(">i4")
            reached = (blocks >= 0).all(axis=2)
            at, move = np.nonzero(reached)
            yield pd.DataFrame(
                {"block": [b.tobytes() for b in blocks[reached]], "guest": move > 0, "word": words[at], "n": batch["n"].to_numpy()[at]}
            )

    return words.mapInPandas(deal, "block binary, guest boolean, word string, n long")


def split_crowded(rows: DataFrame, most: int = CROWDED) -> DataFrame:
    """Add ``piece``: a block with more than ``most`` words at home is compared in several pieces.

    Words at home are dealt over the pieces; every word also visits the
    later pieces of its own block, and guests visit all of them.
    """
    home = rows.where("not guest").groupBy("block").count().where(F.col("count") > most)
    pieces = home.select("block", F.ceil(F.col("count") / most).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")
    first = F.when(F.col("guest"), F.lit(0)).otherwise(own)
    visits = F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(F.sequence(first, F.col("pieces") - 1))
    dealt = rows.join(pieces, "block", "left").withColumn("own", F.coalesce(own, F.lit(0)))
    spread = dealt.select("block", "guest", "word", "n", "own", F.explode(visits).alias("piece"))
    return spread.select("block", "piece", (F.col("guest") | (F.col("own") != F.col("piece"))).alias("guest"), "word", "n")


class Words:
    """Words of one block: their letters from the front and from the back, and their letter counts.

    Letters are Latin-1 bytes. The words are in code-point order, and each has
    ``width`` letters or one less.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray, width: int, columns: np.ndarray):
        self.words, self.n = words, n
        padded = "".join([w.ljust(width, "\0") for w in words]).encode("latin-1")
        self.front = np.frombuffer(padded, np.uint8).reshape(-1, width)
        self.back = self.front[:, ::-1].copy()
        shorter = self.front[:, -1] == 0
        self.back[shorter] = np.roll(self.back[shorter], -1, axis=1)
        letters = columns.max() + 1
        cells = np.arange(len(words))[:, None] * letters + columns[self.front]
        counts = np.bincount(cells.ravel(), minlength=len(words) * letters).reshape(-1, letters)[:, 1:].astype(np.float64)
        norms, ones = (counts * counts).sum(axis=1, keepdims=True), np.ones((len(words), 1))
        # The product of one side's ``far`` and another's ``near`` is their squared distance.
        self.far, self.near = np.hstack([-2 * counts, norms, ones]), np.hstack([counts, ones, norms])


def one_edit(some: Words, others: Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the different words at places ``i`` and ``j`` are one letter inserted, deleted or replaced apart.

    The longer of them is as long as the block's width, so all but one of its
    letters must agree from the front or from the back.
    """
    shared = np.zeros(len(i), dtype=np.int64)
    for a, b in ((some.front, others.front), (some.back, others.back)):
        shared += np.logical_and.accumulate(a[i] == b[j], axis=1).sum(axis=1)
    return shared >= some.front.shape[1] - 1


def near_pairs(some: Words, others: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``some`` and ``others`` of words one edit apart; each pair once if both are the same words."""
    left, right = [], []
    step = max(1, CELLS_AT_ONCE // len(others.words))
    for start in range(0, len(some.words), step):
        i, j = np.nonzero(some.far[start : start + step] @ others.near.T <= 2)
        i += start
        if some is others:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 100_000):
            x, y = i[at : at + 100_000], j[at : at + 100_000]
            near = one_edit(some, others, x, y)
            left.append(x[near])
            right.append(y[near])
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _summed(some: Words, others: Words, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row per word of ``some``: how many near words, and the most used of them (the smallest of several)."""
    order = np.lexsort((j, -others.n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    x, y = i[first], j[first]
    counts = np.diff(np.append(first, len(i)))
    return some.words[x], some.n[x], counts, others.n[y], others.words[y]


def near_words(rows: DataFrame, classes: list[str]) -> DataFrame:
    """Per word and block with a near word: the number of near words and the most used one.

    The rows of a block arrive together, words at home first. Only those are
    held, and later rows are compared with them as they come.
    """
    columns = np.zeros(256, dtype=np.int64)
    alphabet = "".join(classes)
    columns[[ord(letter) for letter in alphabet]] = np.arange(1, len(alphabet) + 1)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: tuple[bytes, int] | None = None
        width, held = 0, []
        for batch in slices(batches, "word"):
            if len(batch) == 0:
                continue
            blocks, pieces, guest, words, n = (batch[c].to_numpy() for c in ("block", "piece", "guest", "word", "n"))
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (pieces[1:] != pieces[:-1]) | (guest[1:] != guest[:-1])) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if (blocks[start], pieces[start]) != block:
                    block, held = (blocks[start], pieces[start]), []
                    width = int(np.frombuffer(blocks[start], ">i4").sum())
                if guest[start] and not held:
                    continue
                new = Words(words[start:end], n[start:end], width, columns)
                if not guest[start]:
                    held.append(new)
                for others in held:
                    i, j = near_pairs(new, others)
                    if len(i):
                        found += [_summed(new, others, i, j), _summed(others, new, j, i)]
            if found:
                columns_found = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pd.DataFrame(dict(zip(("word", "n", "n_near", "near_n", "near"), columns_found, strict=True)))

    together = rows.repartition("block", "piece").sortWithinPartitions("block", "piece", "guest", "word")
    return together.mapInPandas(compare, NEAR_SCHEMA)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where a word's ``form``, that word's form and so on end.

    Every round doubles the steps taken. A form is used at least twice as
    often as its word, so a chain is never a circle and ends after a few rounds.
    """
    links = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """Words of all texts with the commoner spelling that each is a variant of.

    Words are maximal runs of Latin letters (A-Z and U+00C0 to U+00FF) after
    lower-casing A-Z, with at least ``least_letters`` letters and
    ``least_uses`` uses (``n``). Two words are near if one letter is inserted,
    deleted or replaced. ``form`` is the most used near word, ties going to
    the smaller one, if it is used at least twice as often as the word, else
    null; ``root`` is reached from form to form and is the word itself
    without one; ``n_near`` counts the near words. Only ``text`` is read: null
    and empty texts hold no words, repeated rows count as often as they stand,
    and an empty table gives an empty result.
    """
    words = materialize(word_counts(docs, least_letters, least_uses))
    classes = letter_classes(words)
    rows = split_crowded(materialize(block_rows(words, classes)))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("near_n"), F.lit(None).cast("string").alias("near"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    summed = near_words(rows, classes).unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    kept = -F.col("best.less") >= 2 * F.col("n")
    forms = materialize(summed.select("word", F.when(kept, F.col("best.near")).alias("form"), "n", "n_near", F.when(kept, -F.col("best.less")).alias("form_n")))
    return forms.join(follow_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
