"""Running (cumulative) aggregates that stay parallel for hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one sender who writes a tenth of the archive would be processed by a single
core.  These helpers split each key by its rows instead:

1. the rows are range-partitioned by key and order, and the partition number
   is their bucket, so a key with many rows spans many buckets whatever its
   dates are;
2. within each ``(key, bucket)`` a window computes the running value;
3. each bucket's total comes from the same window output with no new
   shuffle, and a small window over bucket totals (one row per bucket)
   gives what all earlier buckets of the key contributed;
4. a join on ``(key, bucket)`` adds that prefix to every row.

The window output feeds both the rows and the bucket totals, so it is
checkpointed once (see :func:`mailflow.session.materialize`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.session import materialize

BUCKET = "_bucket"

# Aggregate kinds: the running function within a bucket, the function that
# folds bucket totals together, and how the prefix joins the local value.
_KINDS = {
    "count": (lambda v: F.count(v), lambda v: F.sum(v), lambda local, before: local + F.coalesce(before, F.lit(0))),
    "sum": (lambda v: F.sum(v), lambda v: F.sum(v), lambda local, before: F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))),
    "min": (lambda v: F.min(v), lambda v: F.min(v), lambda local, before: F.least(local, before)),
    "max": (lambda v: F.max(v), lambda v: F.max(v), lambda local, before: F.greatest(local, before)),
}


def with_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Number even slices of the rows in ``order``; rows that tie share a slice.

    An earlier slice holds only rows that come earlier.  The numbers depend on
    sampled bounds, so a result that reads them twice must be checkpointed.
    """
    return df.repartitionByRange(*order).withColumn(BUCKET, F.spark_partition_id())


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: Sequence[tuple[str, str, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over ``keys`` in ``order``.

    The frame holds the rows up to and including the current one, or only
    the rows before it when ``include_current`` is false (then a first row
    gets 0 for a count and null otherwise).  ``aggregates`` holds
    ``(output name, kind, value)`` with kind one of ``count``, ``sum``,
    ``min`` or ``max``.  ``order`` must be a total order within a key for the
    result to be deterministic.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    with_bucket = with_buckets(df, [*keys, *order])
    local_frame = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    )
    local = materialize(
        with_bucket.select(
            "*",
            *[_KINDS[kind][0](value).over(local_frame).alias(f"_local_{name}") for name, kind, value in aggregates],
        )
    )
    bucket_totals = local.groupBy(*part).agg(
        *[_KINDS[kind][0](value).alias(f"_bucket_{name}") for name, kind, value in aggregates]
    )
    earlier = (
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = bucket_totals.select(
        *part,
        *[_KINDS[kind][1](F.col(f"_bucket_{name}")).over(earlier).alias(f"_before_{name}") for name, kind, _ in aggregates],
    )
    joined = local.join(prefix, on=part, how="inner")
    return joined.select(
        *df.columns,
        *[
            _KINDS[kind][2](F.col(f"_local_{name}"), F.col(f"_before_{name}")).alias(name)
            for name, kind, _ in aggregates
        ],
    )
