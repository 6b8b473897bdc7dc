"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and works on all documents that the stage before
it kept. Stages other than the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language
from strata.llm.exact_duplicates import exact_duplicates, text_digest
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.operators.sinks import stage
from strata.sources.tables import landing_table


def _only(docs: DataFrame, chosen: DataFrame, text_key: F.Column) -> DataFrame:
    """The rows of ``docs`` whose id and text key are in ``chosen``; of equal rows, one."""
    chosen = chosen.toDF("id", "text_key").select(F.concat_ws(":", "id", "text_key").alias("key"))
    keyed = docs.select(F.struct("*").alias("row"), F.concat_ws(":", "doc_id", text_key).alias("key"))
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tell the language where ``lang`` is null, and drop documents in none (without a letter).

    The model learns from the documents that have a language; these keep theirs. Without any,
    no language can be told, which is no reason to drop a text or to fill ``lang``. Null and
    empty texts go. Each row is judged by its own text, so repeated ids and rows don't matter.
    """
    model = language.learn(docs)
    found = docs.select(F.struct("*").alias("row"),
                        language.language_of(F.col("text"), model)["lang_pred"].alias("lang_pred"))
    told = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    return (found.where(told.isNotNull() | F.col("row.text").rlike(r"\p{L}"))
            .withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", told)))
            .select("row.*"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents whose texts differ in white space at most.

    The longest stays, then the smallest id. Null texts are empty texts, of which one stays.
    """
    chosen = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    return _only(docs, chosen, text_digest(F.col("text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates.

    Texts without words are alike to nothing, so they stay. Of equal rows, one stays.
    """
    chosen = near_duplicates(docs).where("kept").select("doc_id", "text_hash")
    return _only(docs, chosen, F.xxhash64(F.coalesce("text", F.lit(""))))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold all documents, with their token ids.

    Null and empty texts hold an end mark alone. Repeated rows are packed as often as they occur.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps to shared storage."""
    docs = landing_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs, _ = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
