"""Exact duplicate texts, with very frequent texts settled before the shuffle.

A text copied into a large share of all rows would put that share into one shuffle
partition. Misra-Gries counters therefore first name every text that could be so frequent.
Their exact winners fit in a small broadcast table, which settles those rows where they
are read. Only the other rows, whose groups are small, are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.sinks import stage

#: A text in more than this share of the rows counts as frequent. At most 1 / FREQUENT
#: texts can, which also bounds the broadcast table.
FREQUENT = 0.001

#: The same result in DuckDB SQL over a view ``documents``.
EXACT_DUPLICATES_SQL = r"""
with digests as (
  select doc_id, length(coalesce(text, '')) as n_points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents
)
select doc_id, first_value(doc_id) over same as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over same as kept, text_sha256
from digests
window same as (partition by text_sha256 order by n_points desc, doc_id)
"""


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 (hexadecimal) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of texts that differ in white space at most.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the
    one with the most code points stays, then the smallest ``doc_id``. Null texts are empty
    texts and equal each other. Where rows repeat an id and a text, one of them is kept. A
    null id loses ties. An empty table gives an empty result.
    """
    digests, _ = stage(docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        F.unhex(text_digest(F.col("text"))).alias("digest"),
    ), "text-digests")
    digests = digests.withColumn("short", F.xxhash64("digest"))
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row")))
    size = F.count(F.lit(1))

    frequent = (digests.select("short").freqItems(["short"], FREQUENT)
                .select(F.explode("short_freqItems").alias("short")))
    winners, _ = stage(digests.join(F.broadcast(frequent), "short")
                       .groupBy("digest").agg(best.alias("best"), size.alias("group_size"))
                       .where(F.col("group_size") > 1), "frequent-texts")
    same_text = Window.partitionBy("digest")
    settled = digests.join(F.broadcast(winners), "digest")
    others = (digests.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"best": best.over(same_text), "group_size": size.over(same_text)}))
    return settled.unionByName(others).select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
