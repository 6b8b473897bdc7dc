"""As-of lookup: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join. Instead of a range join or a per-key window (which sends every
row of a hot key to one task), both sides are unioned and ordered per (key, time
bucket); the latest right time inside a bucket comes from a running ``last`` over that
bucket, and the latest right time of earlier buckets comes from one aggregate row per
(key, bucket), carried forward by a window over a key's buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        left_time: str, right_time: str, out: str,
                        bucket_seconds: int = 86_400,
                        max_lag_seconds: int | None = None) -> DataFrame:
    """Add ``out`` to ``left``: the greatest ``right_time`` of the same key that is at or
    before ``left_time`` (and at most ``max_lag_seconds`` earlier), else NULL.

    Every left row is kept, duplicates included; a left row with a NULL key or time
    gets NULL.
    """
    micros = bucket_seconds * 1_000_000
    cols = left.columns
    usable = F.col(left_time).isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    probes = (left.where(usable)
              .withColumns({"__t": F.unix_micros(F.col(left_time).cast("timestamp")),
                            "__side": F.lit(1), "__r": F.lit(None).cast("long")}))
    known = F.col(right_time).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    marks = (right.where(known)
             .select(*keys, F.unix_micros(F.col(right_time).cast("timestamp")).alias("__t"))
             .withColumns({"__side": F.lit(0), "__r": F.col("__t")}))
    both = (probes.unionByName(marks, allowMissingColumns=True)
            .withColumn("__b", F.floor(F.col("__t") / F.lit(micros))))
    in_bucket = (Window.partitionBy(*keys, "__b").orderBy("__t", "__side")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.withColumn("__in", F.last("__r", ignorenulls=True).over(in_bucket))
    per_bucket = both.groupBy(*keys, "__b").agg(F.max("__r").alias("__bmax"))
    earlier = (Window.partitionBy(*keys).orderBy("__b")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, "__b",
                              F.last("__bmax", ignorenulls=True).over(earlier).alias("__carry"))
    match = F.coalesce("__in", "__carry")
    if max_lag_seconds is not None:
        match = F.when(F.col("__t") - match <= F.lit(max_lag_seconds * 1_000_000), match)
    matched = (local.where(F.col("__side") == 1)
               .join(carry, [*keys, "__b"], "left")
               .select(*cols, F.timestamp_micros(match).alias(out)))
    unmatched = left.where(~usable).withColumn(out, F.lit(None).cast("timestamp"))
    return matched.unionByName(unmatched)
