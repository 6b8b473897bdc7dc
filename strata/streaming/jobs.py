"""Structured Streaming jobs over delivery folders.

Every job keeps its progress and state in a checkpoint folder (shared storage), so a
stopped query resumes where it left off: rows already counted are not counted again
and no row is lost. Sources are file streams; a source path may be a folder or a
glob. ``trigger`` selects continuous micro-batches (``{"processingTime": "1 minute"}``)
or a catch-up run that processes what is there and stops (``{"availableNow": True}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.parsing import day_first_date
from strata.operators import sinks
from strata.plans.campaigns import HOURLY_KEYS, ad_events_silver, with_hour
from strata.sources.files import CSV_OPTIONS
from strata.sources.schemas import AD_EVENT_SCHEMA, LOAN_SCHEMA, RATING_SCHEMA

CATCH_UP = {"availableNow": True}
AD_EVENT_FIELDS = ("campaign_id", "event_time", "os_type", "place_id", "user_id",
                   "event_type", "bid_price", "received_at")


def _source(spark: SparkSession, fmt: str, path: str, schema: StructType,
            max_files_per_trigger: int | None, options: dict | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def _overwrite_each_batch(path: str, fmt: str = "parquet"):
    def write(batch: DataFrame, _batch_id: int) -> None:
        sinks.overwrite(batch, path, fmt)
    return write


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------- ratings


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, non-NULL ratings and their unrounded mean (a running aggregate)."""
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
    )


def start_movie_rating_stats(spark: SparkSession, source: str, checkpoint: str, output: str,
                             source_format: str = "parquet", trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             source_options: dict | None = None,
                             wait: bool = True) -> StreamingQuery:
    """Maintain per-movie rating statistics while rating files arrive.

    The running aggregate lives in the state store; each micro-batch rewrites the
    result table with the complete, current statistics (idempotent on replay).
    """
    stats = movie_rating_stats(_source(spark, source_format, source, RATING_SCHEMA,
                                       max_files_per_trigger, source_options))
    query = (stats.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_overwrite_each_batch(output))
             .trigger(**(trigger or CATCH_UP))
             .start())
    return _run(query, wait)


# --------------------------------------------------------------------------- ad events


def typed_events(events: DataFrame) -> DataFrame:
    """Events typed like the silver event table (whole-number user id, UTC timestamp)."""
    return ad_events_silver(events)


def start_hourly_event_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                              source_format: str = "parquet", trigger: dict | None = None,
                              max_files_per_trigger: int | None = None,
                              source_options: dict | None = None,
                              wait: bool = True) -> StreamingQuery:
    """Running counts per (campaign, UTC date, UTC hour, os_type); nothing is dropped.

    Without an event-time watermark every hour stays open, so any late event still
    counts; the state holds one counter per group.
    """
    events = typed_events(_source(spark, source_format, source, AD_EVENT_SCHEMA,
                                  max_files_per_trigger, source_options))
    counts = with_hour(events).groupBy(*HOURLY_KEYS, "os_type").count()
    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_overwrite_each_batch(output))
             .trigger(**(trigger or CATCH_UP))
             .start())
    return _run(query, wait)


def start_event_dedup(spark: SparkSession, source: str, checkpoint: str, output: str,
                      source_format: str = "parquet", trigger: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      source_options: dict | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Append each distinct event once; a resent copy (all fields equal) is dropped.

    Deduplication keys on all eight delivered fields, NULL equal to NULL. Because rows
    may arrive in any order, no watermark evicts keys: the state keeps one entry per
    distinct event. The file sink commits each
    micro-batch exactly once, so a restart never appends an event twice.
    """
    events = _source(spark, source_format, source, AD_EVENT_SCHEMA, max_files_per_trigger,
                     source_options)
    distinct = events.select(*AD_EVENT_FIELDS).dropDuplicates(list(AD_EVENT_FIELDS))
    query = (distinct.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint)
             .option("path", output)
             .trigger(**(trigger or CATCH_UP))
             .start())
    return _run(query, wait)


def start_late_dropping_hourly_counts(spark: SparkSession, source: str, checkpoint: str,
                                      output: str, lateness: str = "2 hours",
                                      source_format: str = "parquet",
                                      trigger: dict | None = None,
                                      max_files_per_trigger: int | None = None,
                                      source_options: dict | None = None,
                                      wait: bool = True) -> StreamingQuery:
    """Hourly counts per (campaign, os_type) with an event-time watermark.

    The watermark is the newest event time seen minus ``lateness``; a micro-batch drops
    events older than the watermark that the previous batch left, and an hour is
    written once the watermark passes its end, so the state holds only open hours.
    Events without a parsable time are dropped as well.
    """
    events = typed_events(_source(spark, source_format, source, AD_EVENT_SCHEMA,
                                  max_files_per_trigger, source_options))
    counts = (events.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("hour"), "campaign_id", "os_type")
              .count()
              .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
                      "campaign_id", "os_type", "count"))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint)
             .option("path", output)
             .trigger(**(trigger or CATCH_UP))
             .start())
    return _run(query, wait)


# --------------------------------------------------------------------------- loan files


def start_loan_file_ingest(spark: SparkSession, source: str, checkpoint: str, output: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           max_file_age: str = "36500d", wait: bool = True) -> StreamingQuery:
    """Append each new loan CSV file's rows to the bronze loan table exactly once.

    The checkpoint's source log records every file already read, so a file is read
    once however old its modification time (``max_file_age`` keeps late files from
    being skipped) and a restart resumes after the last committed batch.
    """
    options = dict(CSV_OPTIONS)
    options["maxFileAge"] = max_file_age
    options["latestFirst"] = "false"
    rows = _source(spark, "csv", source, LOAN_SCHEMA, max_files_per_trigger, options)
    shaped = rows.select(day_first_date("date").alias("date"),
                         *[c for c in LOAN_SCHEMA.fieldNames() if c != "date"],
                         F.col("_metadata.file_name").alias("inputFile"))
    query = (shaped.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint)
             .option("path", output)
             .trigger(**(trigger or CATCH_UP))
             .start())
    return _run(query, wait)
