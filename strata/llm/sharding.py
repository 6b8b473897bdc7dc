"""Byte-limited shards by extendible hashing.

A row's shard is named by the first bits of its hash. There is one shard of no bits to
begin with, and only a shard above the byte limit is split, on its next bit. The directory
maps every prefix of a common length to the shard that covers it, so that rows find their
shard with one equality join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.sinks import stage

SHARD_BYTES = 64 << 20
#: 31 bits of the key's hash, then 31 of the row's own: rows of one key stay together
#: unless they exceed a shard by themselves.
HASH_BITS = 62
#: Bits that the directory has beyond those that equal shards would need.
SPARE_BITS = 3


def _prefix(bits: int) -> F.Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _directory(rows: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """``cell`` (a prefix of ``bits`` bits) to its shard: prefix, depth and bytes.

    Covers shards of more than ``known`` bits; cells that are still too large are left out.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    depths = F.sequence(F.lit(known + 1), F.lit(bits))
    buckets = (cells.withColumn("depth", F.explode(depths))
               .groupBy("depth", F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix"))
               .agg(F.sum("bytes").alias("bytes")))
    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    shards = (buckets.withColumn("parent_bytes", F.sum("bytes").over(siblings))
              .where((F.col("bytes") <= limit) & (F.col("parent_bytes") > limit)))
    covered = F.expr(f"sequence(shiftleft(prefix, {bits} - depth),"
                     f" shiftleft(prefix + 1, {bits} - depth) - 1)")
    return shards.select(F.explode(covered).alias("cell"), "prefix", "depth",
                         F.col("bytes").alias("shard_bytes"))


def assign_shards(rows: DataFrame, key: str, size: F.Column,
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Give every row a shard so that no shard holds more than ``limit`` bytes.

    ``size`` is a row's size in bytes; null counts as 0. Returns a row per input row: the
    ``key``, ``bytes``, ``shard`` (the hash prefix in binary digits, empty for the only
    shard), ``depth`` (its number of bits) and ``shard_bytes``. A row above the limit fits
    no shard and has one of its own, as have rows that all hash bits leave in a cell above
    it; where their bits are equal, a number follows them (``-2``). Rows of one key, null included, share a shard unless
    together they exceed one. Repeated rows are all kept. An empty table gives an empty result.
    """
    own_bits = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 33)
    key_bits = F.shiftrightunsigned(F.xxhash64(F.col(key)), 33)
    rows, _ = stage(rows.select(
        F.col(key).alias("key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
        F.shiftleft(key_bits, 31).bitwiseOR(own_bits).alias("hash"),
    ), "shard-rows")
    alone = rows.where(F.col("bytes") > limit)
    rest = rows.where(F.col("bytes") <= limit)
    total = rest.agg(F.sum("bytes")).first()[0] or 0
    if total <= limit:
        placed = rest.select("key", "bytes", F.lit(0).cast("long").alias("prefix"),
                             F.lit(0).alias("depth"), F.lit(total).alias("shard_bytes"))
    else:
        placed, known = None, 0
        bits = math.ceil(math.log2(total / limit)) + SPARE_BITS
        while True:
            directory, _ = stage(_directory(rest, known, bits, limit), "shard-directory")
            found = (rest.withColumn("cell", _prefix(bits)).join(directory, "cell")
                     .select("key", "bytes", "prefix", "depth", "shard_bytes"))
            placed = found if placed is None else placed.unionByName(found)
            rest = (rest.withColumn("cell", _prefix(bits))
                    .join(directory.select("cell"), "cell", "left_anti").drop("cell"))
            if bits == HASH_BITS or rest.isEmpty():
                alone = alone.unionByName(rest)  # no bit is left to tell these rows apart
                break
            rest, _ = stage(rest, "shard-rows")
            known, bits = bits, min(HASH_BITS, bits + 2 * SPARE_BITS)
    equal = Window.partitionBy("hash").orderBy("bytes")
    alone = alone.select(
        "key", "bytes", _prefix(HASH_BITS).alias("prefix"), F.lit(HASH_BITS).alias("depth"),
        F.col("bytes").alias("shard_bytes"), F.row_number().over(equal).alias("number"))
    digits = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("lpad(conv(prefix, 10, 2), depth, '0')"))
    number = F.when(F.col("number") > 1, F.concat(F.lit("-"), F.col("number")))
    shard = F.concat(digits, F.coalesce(number, F.lit("")))
    return placed.unionByName(alone, allowMissingColumns=True).select(
        F.col("key").alias(key), "bytes", shard.alias("shard"), "depth", "shard_bytes")
