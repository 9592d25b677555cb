"""Ranked lexical search over a prefix tree of documents.

Documents are reduced to the terms that some searched item holds, written from
the rarest term to the commonest, and merged into a tree in which documents
with the same beginning share a path. Every node knows the largest frequency
of its term and the smallest length measure below it, which bound the score
of all its documents. An item walks the tree depth first from its rarest
term on, and leaves out each branch whose bound lies below the item's lowest
listed score.

A tree is a set of arrays: its documents are sorted by their term lists, so
every node is a range of documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.tables import NO_ID, read_table, slices, stored, table_id, task_id

TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
LISTED = 20
ITEMS_AT_ONCE = 2_000
"""Items of one block; every block reads the documents once, so what a task holds of the items is bounded."""
TREE_ENTRIES = 4_000_000
"""Terms of the documents in one tree."""
FEW = 64
"""Documents of a branch that are scored together instead of being split further."""
SCALE = 1_000_000_000

Items = dict[int | None, Counter[str]]


def text_terms(text: str) -> list[str]:
    """Maximal runs of letters, digits and non-ASCII characters, only A-Z lower-cased."""
    return re.findall(TERM, text.encode().lower().decode())


def document_terms(docs: DataFrame, vocabulary: frozenset[str]) -> DataFrame:
    """``doc_id, n_terms, terms, uses`` of every document with a term; only terms of the vocabulary are listed."""
    places = {term: i for i, term in enumerate(sorted(vocabulary))}

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, "text"):
            sizes, terms, uses = [], [], []
            for text in batch["text"]:
                words = text_terms(text)
                known = Counter(map(places.get, words))
                known.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(known.keys(), np.int32, len(known)))
                uses.append(np.fromiter(known.values(), np.int64, len(known)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_terms": sizes, "terms": terms, "uses": uses})

    source = docs.where("text is not null").select(task_id("doc_id"), "text")
    reduced = source.mapInPandas(reduce, "doc_id long, n_terms long, terms array<int>, uses array<long>")
    return reduced.where("n_terms > 0").withColumn("doc_id", table_id("doc_id"))


def saturation(uses: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term's frequency adds for each unit of its weight, in a document of that length measure."""
    return SCALE * uses // (1000 * uses + 12 * measure)


class DocumentTree:
    """Documents as sorted lists of term ranks (0 is the rarest), and the tree's nodes grouped by term."""

    def __init__(self, doc_ids: np.ndarray, measures: np.ndarray, ranks: list[np.ndarray], uses: list[np.ndarray], n_ranks: int):
        order = sorted(range(len(ranks)), key=lambda i: ranks[i].astype(">u4").tobytes())
        sizes = np.array([len(ranks[i]) for i in order])
        self.doc_ids = doc_ids[order]
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.ranks = np.concatenate([ranks[i] for i in order])
        entry_uses = np.concatenate([uses[i] for i in order])
        doc = np.repeat(np.arange(len(order)), sizes)
        measure = measures[order][doc]
        self.parts = saturation(entry_uses, measure)

        # A document starts a node at every depth beyond what it shares with the document before it.
        depth = np.arange(len(doc)) - self.first[doc]
        before = self.first[np.maximum(doc - 1, 0)] + depth
        same = (doc > 0) & (before < self.first[doc])
        same[same] = self.ranks[before[same]] == self.ranks[same]
        shared = np.minimum.reduceat(np.where(same, len(doc), depth), self.first[:-1])
        by_depth = np.lexsort((doc, depth))
        starts = np.flatnonzero((depth >= shared[doc])[by_depth])
        ends = np.append(starts[1:], len(doc)) - 1
        node_rank = self.ranks[by_depth][starts]
        by_rank = np.lexsort((doc[by_depth][starts], node_rank))
        most_uses = np.maximum.reduceat(entry_uses[by_depth], starts)
        least_measure = np.minimum.reduceat(measure[by_depth], starts)
        self.node_start = doc[by_depth][starts][by_rank]
        self.node_end = doc[by_depth][ends][by_rank] + 1
        self.node_bound = saturation(most_uses, least_measure)[by_rank]
        self.rank_nodes = np.searchsorted(node_rank[by_rank], np.arange(n_ranks + 1))
        self.rank_bound = np.zeros(n_ranks, dtype=np.int64)
        present = np.flatnonzero(np.diff(self.rank_nodes))
        self.rank_bound[present] = np.maximum.reduceat(self.node_bound, self.rank_nodes[present])


class Listing:
    """The highest-scoring documents of one item so far."""

    def __init__(self, most: int):
        self.most, self.floor = most, 1
        self.scores, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        high = scores >= self.floor
        if high.any():
            scores, doc_ids = np.concatenate([self.scores, scores[high]]), np.concatenate([self.doc_ids, doc_ids[high]])
            best = np.lexsort((doc_ids, -scores))[: self.most]
            self.scores, self.doc_ids = scores[best], doc_ids[best]
            if len(best) == self.most:
                self.floor = int(self.scores[-1])


def search(tree: DocumentTree, ranks: np.ndarray, weights: np.ndarray, listing: Listing) -> None:
    """Add to ``listing`` the documents of ``tree`` that belong there.

    ``ranks`` holds the item's terms in order; ``weights`` has a place for
    every rank and is zero for the terms that the item lacks.
    """
    own = weights[ranks]
    rest = np.append(np.cumsum((own * tree.rank_bound[ranks])[::-1])[::-1], 0)  # the most that the terms from here on can add
    scored = np.zeros(len(tree.doc_ids), dtype=bool)
    # Branches still to walk: a range of documents, the item's next term, and the most that the terms before it gave.
    branches = [(0, len(tree.doc_ids), 0, 0)]
    while branches:
        start, end, at, gained = branches.pop()
        if gained + rest[at] < listing.floor:
            continue
        if at == len(ranks) or end - start <= FEW:
            new = start + np.flatnonzero(~scored[start:end])
            if len(new):
                first, last = tree.first[start], tree.first[end]
                scores = np.add.reduceat(weights[tree.ranks[first:last]] * tree.parts[first:last], tree.first[start:end] - first)
                scored[start:end] = True
                listing.add(scores[new - start], tree.doc_ids[new])
            continue
        branches.append((start, end, at + 1, gained))  # documents without the term
        low, high = tree.rank_nodes[ranks[at]], tree.rank_nodes[ranks[at] + 1]
        low, high = low + np.searchsorted(tree.node_start[low:high], [start, end])
        bounds = gained + own[at] * tree.node_bound[low:high]
        open_nodes = np.flatnonzero((bounds + rest[at + 1] >= listing.floor) & ~scored[tree.node_start[low:high]])
        for node in open_nodes[np.argsort(bounds[open_nodes], kind="stable")]:  # the most promising one is walked first
            branches.append((int(tree.node_start[low + node]), int(tree.node_end[low + node]), at + 1, int(bounds[node])))


def _search_block(docs: DataFrame, items: Items, most: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = frozenset(term for terms in items.values() for term in terms)
    reduced = stored(document_terms(docs, vocabulary), "document-terms")
    n_docs, n_terms = reduced.agg(F.count("*"), F.sum("n_terms")).first()
    listed = "item_id long, rank int, doc_id long, score long"
    if not n_docs or not vocabulary:
        return spark.createDataFrame([], listed)
    holders = dict(reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row per term of the items
    names = sorted(vocabulary)
    order = sorted(range(len(names)), key=lambda term: (holders.get(term, 0), term))
    rank_of = np.zeros(len(names), dtype=np.int64)
    rank_of[order] = np.arange(len(names))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(term, 0) + 1))) for term in order], dtype=np.int64)
    place = {name: rank_of[i] for i, name in enumerate(names)}
    wanted = {item: {int(place[term]): uses for term, uses in terms.items()} for item, terms in items.items()}

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[DocumentTree]:
        held: list[pd.DataFrame] = []
        entries = 0
        for batch in batches:
            held.append(batch)
            entries += int(batch["terms"].str.len().sum())
            if entries >= TREE_ENTRIES:
                yield tree(pd.concat(held))
                held, entries = [], 0
        if entries:
            yield tree(pd.concat(held))

    def tree(rows: pd.DataFrame) -> DocumentTree:
        ranks, uses = [], []
        for terms, counts in zip(rows["terms"], rows["uses"], strict=True):
            own = rank_of[terms]
            by_rank = np.argsort(own)
            ranks.append(own[by_rank])
            uses.append(counts[by_rank])
        measures = 75 + 25 * rows["n_terms"].to_numpy(np.int64) * n_docs // n_terms
        return DocumentTree(rows["doc_id"].to_numpy(np.int64), measures, ranks, uses, len(names))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listings = {item: Listing(most) for item in wanted}
        weights = np.zeros(len(names), dtype=np.int64)
        for documents in trees(batches):
            for item, terms in wanted.items():
                ranks = np.array(sorted(terms), dtype=np.int64)
                weights[ranks] = weight[ranks] * np.array([terms[r] for r in ranks.tolist()], dtype=np.int64)
                search(documents, ranks, weights, listings[item])
                weights[ranks] = 0
        for item, listing in listings.items():
            name = NO_ID if item is None else item
            yield pd.DataFrame({"item_id": np.full(len(listing.scores), name), "doc_id": listing.doc_ids, "score": listing.scores})

    held = reduced.where("doc_id is not null and size(terms) > 0")
    found = held.mapInPandas(find, "item_id long, doc_id long, score long").withColumn("item_id", table_id("item_id"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = LISTED) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents that match each item best.

    Terms are runs of letters, digits and non-ASCII characters after
    lower-casing A-Z. A rare term weighs more, further uses in a document add
    ever less, and long documents need more of them. Equal scores are ranked
    by ``doc_id``; documents without a common term are never listed.

    A null text has no terms. Rows of ``docs`` without an id count in the
    statistics but are not listed; equal rows are listed each. Rows of
    ``items`` that share an id (null included) are one item with the terms of
    all its different texts. Without items or documents the result is empty.
    """
    whole = items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    grouped = whole.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text"))
    for block in batched(grouped.toLocalIterator(), ITEMS_AT_ONCE):
        result = result.unionByName(_search_block(docs, {item: Counter(text_terms(text)) for item, text in block}, most))
    return result


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
