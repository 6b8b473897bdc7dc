"""Merges expressed as joins and aggregates, for file formats without MERGE.

* ``latest_per_key`` keeps one row per key, the greatest by an ordering; it is an
  aggregate with map-side combining, so a key holding a third of all rows is
  reduced inside each task before the shuffle.
* ``upsert`` is a type-1 MERGE: matched target rows take the source row, new keys
  are inserted, other target rows stay. NULL keys never match.
* ``additive_merge`` adds matched measures (target + source) and inserts the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATEST = "__latest"
_IN_TARGET = "__in_target"
_IN_SOURCE = "__in_source"


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   keep_null_keys: bool = True) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order`` values.

    Remaining ties are broken on the other columns, so the choice is deterministic
    and exact duplicates collapse. Rows with a NULL key are kept as they are.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"__o{i}" for i in range(len(order_cols))]
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c) for c in value_cols])
    key_null = any_null(keys)
    chosen = (df.where(~key_null)
              .groupBy(*keys)
              .agg(F.max(packed).alias(_LATEST))
              .select(*[F.col(c) if c in keys else F.col(f"{_LATEST}.{c}").alias(c)
                        for c in df.columns]))
    if keep_null_keys:
        chosen = chosen.unionByName(df.where(key_null))
    return chosen


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           target_keys_unique: bool = False) -> DataFrame:
    """Type-1 upsert of ``source`` into ``target`` on ``keys`` with SQL MERGE semantics.

    Each target row whose key equals a source key is replaced by that source row (a
    key repeated in the target is replaced as often as it occurs); source rows with
    no match are inserted; all other target rows stay. ``source`` must hold at most
    one row per non-NULL key, as MERGE requires; use ``latest_per_key`` first.

    When the target is known to hold each non-NULL key at most once (a table kept by
    this function), ``target_keys_unique`` skips counting target keys: the result is
    then one anti join and a union.
    """
    cond = [target[k] == source[k] for k in keys]
    kept = target.join(source, cond, "left_anti")
    if target_keys_unique:
        return kept.unionByName(source)
    matched_count = target.select(*keys).where(~any_null(keys)).groupBy(*keys).count()
    replacing = (source.join(matched_count, list(keys), "left")
                 .withColumn("__copies", F.coalesce(F.col("count"), F.lit(1)))
                 .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
                 .select(*source.columns))
    return kept.unionByName(replacing)


def has_multiple_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> bool:
    """True when several source rows match one target row, on which SQL MERGE fails.

    Repeated source keys that match no target row are inserted, so they do not count.
    """
    dup = (source.where(~any_null(keys)).groupBy(*keys).count().where(F.col("count") > 1)
           .join(target.select(*keys).distinct(), list(keys), "left_semi"))
    return not dup.isEmpty()


def additive_merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   measures: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``: matched rows add every measure, the rest pass.

    Rows match when all keys are equal and non-NULL. A matched measure is
    ``target + source`` (NULL if either is NULL). Unmatched rows of both sides are
    kept unchanged, so a group with a NULL key appears once from each side.
    """
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col(f"t.{_IN_TARGET}").isNotNull()
    in_s = F.col(f"s.{_IN_SOURCE}").isNotNull()
    cols = []
    for c in target.columns:
        if c in measures:
            cols.append(F.when(in_t & in_s, F.col(f"t.{c}") + F.col(f"s.{c}"))
                        .when(in_t, F.col(f"t.{c}"))
                        .otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*cols)
