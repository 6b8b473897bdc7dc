"""Alerts for customers who take several loans within a few days, while loans arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType, TimestampType

from strata.functions.parsing import day_first_date
from strata.functions.text import unicode_trim
from strata.operators.sinks import hadoop_path
from strata.sources.schemas import LOAN_SCHEMA

DELIVERED_LOANS = StructType([*LOAN_SCHEMA.fields]).add("source_file", StringType()).add(
    "file_time", TimestampType())
DAYS = ("customer_id string, loan_date date, loans long, channels array<string>, "
        "bucket int, batch long")
ALERTS = "customer_id string, loan_date date, loans long, channels long, bucket int"
ALERT_DAYS = 7
ALERT_LOANS = 3


def loans_per_day(loans: DataFrame) -> DataFrame:
    """Each customer's loans of a day and their channels; rows without customer or date are left out."""
    return (loans.select(F.upper(unicode_trim("customerId")).alias("customer_id"),
                         day_first_date("date").alias("loan_date"), "evaluationChannel")
            .where("customer_id <> '' AND loan_date IS NOT NULL")
            .groupBy("customer_id", "loan_date")
            .agg(F.count(F.lit(1)).alias("loans"), F.collect_set("evaluationChannel").alias("channels")))


def stacked_loans(days: DataFrame) -> DataFrame:
    """Days on which a customer took a loan and has ``ALERT_LOANS`` within ``ALERT_DAYS`` days.

    A window holds at most one row for each day, however many loans a customer takes.
    """
    daily = days.groupBy("bucket", "customer_id", "loan_date").agg(
        F.sum("loans").alias("loans"), F.flatten(F.collect_list("channels")).alias("channels"))
    week = (Window.partitionBy("bucket", "customer_id").orderBy(F.unix_date("loan_date"))
            .rangeBetween(1 - ALERT_DAYS, 0))
    return (daily.select("customer_id", "loan_date", F.sum("loans").over(week).alias("loans"),
                         F.size(F.array_distinct(F.flatten(F.collect_list("channels").over(week))))
                         .cast("long").alias("channels"), "bucket")
            .where(F.col("loans") >= ALERT_LOANS))


def start_loan_stacking_alerts(spark: SparkSession, source: str, checkpoint: str, output: str,
                               buckets: int = 64, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None,
                               source_options: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the alert table below ``output`` up to date with every batch of delivered loans.

    Loans equal in all columns count once, in whatever order they arrive. Each batch stores what it
    adds to its customers' days, then rewrites the alerts of the hash buckets that hold these
    customers. Both writes replace what an earlier try of the same batch wrote, so a restart
    neither loses nor doubles a loan. ``buckets`` must stay the same over restarts.
    """
    days, alerts = f"{output}/days", f"{output}/alerts"
    for path in (days, alerts):
        folder, fs = hadoop_path(spark, path)
        fs.mkdirs(folder)

    def store(rows: DataFrame, path: str, *partitions: str) -> None:
        (rows.repartition("bucket").write.mode("overwrite").partitionBy(*partitions)
         .option("partitionOverwriteMode", "dynamic").parquet(path))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
        store(loans_per_day(batch).withColumns({"bucket": bucket, "batch": F.lit(batch_id)}),
              days, "bucket", "batch")
        stored = session.read.schema(DAYS).parquet(days)
        changed = [r.bucket for r in stored.where(F.col("batch") == batch_id)
                   .select("bucket").distinct().collect()]
        if changed:
            store(stacked_loans(stored.where(F.col("bucket").isin(changed))), alerts, "bucket")

    reader = spark.readStream.schema(DELIVERED_LOANS).options(**(source_options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).dropDuplicates().writeStream.foreachBatch(update)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{output}/alerts").drop("bucket")
