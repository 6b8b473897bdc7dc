"""Corpus jobs over the landing tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, language, warc
from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.filter_audit import audit_filters
from strata.llm.html_text import extract_main_text
from strata.llm.licenses import find_licenses
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.sharding import assign_shards
from strata.llm.similarity_join import similar_documents
from strata.llm.vector_search import nearest, whole_components
from strata.sources.tables import landing_table


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts."""
    return exact_duplicates(landing_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard of at most 64 MiB of text for every document."""
    docs = landing_table(spark, base_dir, "documents")
    return assign_shards(docs, "doc_id", F.octet_length("text"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(landing_table(spark, base_dir, "documents"), width=3, similarity=85)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens that hold all documents."""
    return pack_documents(landing_table(spark, base_dir, "documents"))


def document_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return byte_bpe.round_trip(landing_table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the archived records."""
    return warc.round_trip(landing_table(spark, base_dir, "pages"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(landing_table(spark, base_dir, "pages"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors for every vector whose id is divisible by 50."""
    vectors = landing_table(spark, base_dir, "embeddings").select(
        "vec_id", whole_components(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and wordings in every document."""
    return find_licenses(landing_table(spark, base_dir, "documents")).drop("spans")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned without the quarter that is held out."""
    docs = landing_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each quality filter removes from each language, in every order of applying them."""
    return audit_filters(landing_table(spark, base_dir, "documents"),
                         landing_table(spark, base_dir, "labels"))


def document_similarity_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents joined where their sets of three-word shingles are at least 90 % alike."""
    return similar_documents(landing_table(spark, base_dir, "documents"), width=3, similarity=90)
