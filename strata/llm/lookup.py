"""The texts of chosen documents, without shuffling all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, a power of two. Its table has at most one row for each 64 of them.
FILTER_BITS = 1 << 24


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the rows of ``texts`` that ``wanted`` names, one for each node.

    ``texts`` has ``doc_id``, ``text`` and ``text_hash``; ``wanted`` has ``node``, ``doc_id`` and
    ``text_hash``. A bit is set for the hash of each wanted row. Rows whose bit isn't set are
    dropped where they are read, so few others reach the join. With many millions of wanted
    rows most bits are set, and the join gets all texts.
    """
    place = f"text_hash & {FILTER_BITS - 1}"
    bit = f"shiftleft(1L, cast({place} & 63 as int))"
    words = wanted.groupBy(F.expr(f"shiftright({place}, 6)").alias("word")).agg(
        F.bit_or(F.expr(bit)).alias("bits"))
    may_match = texts.withColumn("word", F.expr(f"shiftright({place}, 6)")).join(
        F.broadcast(words), "word").where(f"(bits & {bit}) != 0").select("doc_id", "text", "text_hash")
    chosen = wanted.select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return may_match.join(chosen, same).dropDuplicates(["node"]).select("node", "text")
