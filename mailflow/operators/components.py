"""Connected components of a link table, without gathering links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Alternating star contraction: each round joins every node's neighbours
    to the smallest of them, so long chains shrink by a constant factor. A
    node with very many links contributes one partial minimum per task. Each
    round is checkpointed, which cuts the lineage. Links with a null end and
    links from a node to itself add nothing; without links the result is empty.
    """
    ends = F.greatest(left, right).alias("node"), F.least(left, right).alias("to")
    edges = materialize(links.where(F.col(left) != F.col(right)).select(*ends).distinct())
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low"))
    return (
        both.where(F.col("to") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("to").alias("node"), F.least("node", "low").alias("to"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("low"))
    rest = edges.join(smallest, "node").where(F.col("to") != F.col("low"))
    return (
        rest.select(F.col("to").alias("node"), F.col("low").alias("to"))
        .unionByName(smallest.withColumnRenamed("low", "to"))
        .distinct()
    )
