"""Ordered operations within a key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task;
a key holding a third of all rows then becomes one enormous sort. These operators
partition the window by (key, bucket) instead, where ``bucket`` is a coarse column
that grows with the ordering (for example the hour of a timestamp). Each bucket is
sorted on its own; what crosses a bucket boundary (the last row of the previous
non-empty bucket, or the running count before it) is computed from one aggregate
row per (key, bucket), whose count is bounded by the number of buckets, not rows.

Keys must be non-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                    values: Sequence[str], out: str,
                    tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row of the same key.

    Rows are ordered by ``order`` then ``tie_breakers``; ``bucket`` must not decrease
    along that order. The first row of a key gets NULL.
    """
    full_order = [*order, *tie_breakers]
    packed = F.struct(*[F.col(c) for c in values])
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*full_order)
    with_lag = df.withColumn("__lag", F.lag(packed).over(in_bucket))

    ordering = F.struct(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(full_order)],
                        packed.alias("__v"))
    last_of_bucket = df.groupBy(*keys, bucket).agg(F.max(ordering).alias("__last"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = last_of_bucket.select(*keys, bucket,
                                  F.lag(F.col("__last.__v")).over(across).alias("__carry"))
    return (with_lag.join(carry, [*keys, bucket], "left")
            .withColumn(out, F.coalesce("__lag", "__carry"))
            .drop("__lag", "__carry"))


def running_count(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  flag: str, out: str) -> DataFrame:
    """Add ``out``: the sum of integer ``flag`` over all rows of the key up to this row.

    Rows with equal ``order`` values (peers) share one value, which includes all of
    them. ``bucket`` must not decrease along ``order``.
    """
    in_bucket = (Window.partitionBy(*keys, bucket).orderBy(*order)
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(flag).alias("__n"))
    before = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(*keys, bucket,
                                F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (df.withColumn("__within", F.sum(flag).over(in_bucket))
            .join(offsets, [*keys, bucket], "left")
            .withColumn(out, F.col("__within") + F.col("__offset"))
            .drop("__within", "__offset"))
