"""Streaming queries run over the landing tables.

A catch-up trigger processes what is there and stops. Checkpoints and outputs go to a new folder
below the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import sinks
from strata.session import configure, scratch_path
from strata.streaming import jobs, loan_alerts


def _landing_source(base_dir: str, name: str) -> str:
    """The stream source of a landing table, be it one file or a folder of files.

    Spark takes a plain path to a stream source for a folder; a pattern may also match a file.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def ratings_stream_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    root = scratch_path(spark, "ratings-stream")
    jobs.start_movie_rating_stats(spark, _landing_source(base_dir, "ratings"),
                                  f"{root}/checkpoint", f"{root}/stats")
    return sinks.read_table(spark, f"{root}/stats")


def ad_events_stream_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    root = scratch_path(spark, "events-stream-hourly")
    jobs.start_hourly_event_counts(spark, _landing_source(base_dir, "ad_events"),
                                   f"{root}/checkpoint", f"{root}/counts")
    return sinks.read_table(spark, f"{root}/counts")


def ad_events_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    root = scratch_path(spark, "events-stream-dedup")
    jobs.start_event_dedup(spark, _landing_source(base_dir, "ad_events"), f"{root}/checkpoint",
                           f"{root}/events")
    return sinks.read_table(spark, f"{root}/events")


def loan_stacking_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    root = scratch_path(spark, "loan-alerts")
    loan_alerts.start_loan_stacking_alerts(spark, _landing_source(base_dir, "loan_txns"),
                                           f"{root}/checkpoint", root)
    return loan_alerts.read_alerts(spark, root)
