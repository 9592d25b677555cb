"""Nearest neighbours by collision counting over sorted projections.

Every vector is projected on random lines, and each line keeps its values
sorted. A query opens a window around its own value on every line. Vectors
that fall into enough of these windows are verified against the query. If too
few verified vectors lie within the window's radius, all windows widen and
are read again from the same sorted arrays, so one index serves every radius.
Queries go through an index in groups: a group's windows are counted, and its
vectors verified, by whole arrays.

The table is dealt into blocks by a hash of the vector id, and the queries
are sent to every block in blocks of their own, so a task holds one of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailflow.llm.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50
"""Every vector whose id is divisible by this is a query."""
LINES = 48
REACH = 1.5
"""Half a window's width, in multiples of the radius searched."""
SHARE = 0.7
"""Share of the lines on which a vector must fall into the window."""
RADII = 0.3 * 1.3 ** np.arange(9)
"""Radii searched, in order. Unit vectors are at most 2 apart, so the last one holds them all."""
ROUNDING = 1e-9
"""Squared distances that differ by less may be equal."""
BLOCK_ROWS, QUERY_ROWS = 8192, 4096
QUERIES_AT_ONCE = 32
"""Queries searched together, which bounds the arrays that hold a value for each query and vector."""


class ProjectionIndex:
    """Sorted projections of unit vectors on ``LINES`` fixed random lines."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(5).standard_normal((vectors.shape[1], LINES))
        values = (vectors @ self.lines).T
        order = np.argsort(values, axis=1, kind="stable")
        self.values = np.take_along_axis(values, order, axis=1)
        # Where each vector stands on each line; small integers are quicker to compare than the values.
        places = np.arange(len(vectors), dtype=np.min_scalar_type(len(vectors)))
        self.places = np.empty(order.shape, places.dtype)
        np.put_along_axis(self.places, order, places[None, :], axis=1)

    def colliding(self, centres: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For each query, which vectors fall into its window on enough lines; ``reach`` is half its windows' width."""
        hits = np.zeros((len(centres), len(self.vectors)), np.uint8)
        for values, places, centre in zip(self.values, self.places, centres.T, strict=True):
            first = np.searchsorted(values, centre - reach, "left").astype(places.dtype)[:, None]
            end = np.searchsorted(values, centre + reach, "right").astype(places.dtype)[:, None]
            hits += ((places >= first) & (places < end)).view(np.uint8)
        return hits >= SHARE * LINES

    def near(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each unit vector, the rows of the ``wanted`` nearest verified vectors, and of any as near as the last of them.

        A query takes the smallest radius that holds enough verified vectors.
        Windows of a larger radius contain those of a smaller one, so it is
        found by halving the list of radii.
        """
        centres = queries @ self.lines
        found = [np.empty(0, int)] * len(queries)
        low, high = np.zeros(len(queries), int), np.full(len(queries), len(RADII) - 1)
        while len(left := np.flatnonzero(low <= high)):
            step = (low[left] + high[left]) // 2
            radius = RADII[step]
            met = self.colliding(centres[left], REACH * radius)
            seen = np.flatnonzero(met.any(axis=0))
            met = met[:, seen]
            squares = np.where(met, 2 - 2 * (queries[left] @ self.vectors[seen].T), np.inf)
            enough = (np.count_nonzero(squares <= radius[:, None] ** 2, axis=1) >= wanted) | (step == len(RADII) - 1)
            for i in np.flatnonzero(enough):
                rows = np.flatnonzero(met[i])
                if len(rows) > wanted:
                    last = np.partition(squares[i, rows], wanted - 1)[wanted - 1]
                    rows = rows[~(squares[i, rows] > last + ROUNDING)]
                found[left[i]] = seen[rows]
            high[left[enough]] = step[enough] - 1
            low[left[~enough]] = step[~enough] + 1
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest vectors by cosine, without the query's own row.

    Both tables hold ``vec_id, embedding``. Vectors that are null, zero or
    hold a null or non-finite component take no part; vectors of another
    length than the query's are no candidates. Equal scores rank by
    ``vec_id``. Repeated rows count once. The score is the cosine of the
    original vectors in double precision.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def usable(table: DataFrame) -> DataFrame:
        # Components keep their type until they are compared, because single precision takes half the room in a shuffle.
        ids = table.select(F.col("vec_id").cast("long"), "embedding")
        return ids.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False))).dropDuplicates(["vec_id"])

    base, asked = usable(vectors), usable(queries).withColumnRenamed("vec_id", "query_id")
    sizes = base.agg(F.count("*")).crossJoin(asked.agg(F.count("*"))).first()  # two counts
    blocks, query_blocks = (max(1, -(-n // most)) for n, most in zip(sizes, (BLOCK_ROWS, QUERY_ROWS), strict=True))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = base.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    sent = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, wanted in theirs.groupby(theirs["embedding"].str.len()):
            rows = mine[mine["embedding"].str.len() == length]
            if len(rows) == 0:
                continue
            ids, raw = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(float)
            norms = np.sqrt((raw * raw).sum(axis=1))
            index = ProjectionIndex(raw / norms[:, None])
            for start in range(0, len(wanted), QUERIES_AT_ONCE):
                some = wanted.iloc[start : start + QUERIES_AT_ONCE]
                asking = np.stack(some["embedding"].to_numpy()).astype(float)
                asking_norms = np.sqrt((asking * asking).sum(axis=1))
                rows_near = index.near(asking / asking_norms[:, None], neighbours + 1)
                for query_id, vector, norm, near in zip(some["query_id"], asking, asking_norms, rows_near, strict=True):
                    near = near[ids[near] != query_id]
                    scores = (raw[near] * vector).sum(axis=1) / (norms[near] * norm)
                    best = np.lexsort((ids[near], -scores))[:neighbours]
                    found += [(query_id, ids[near[i]], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ("block", "query_block")
    partial = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
