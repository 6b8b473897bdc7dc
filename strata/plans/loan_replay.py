"""A loan job that merges every table on the customer id, to show what that loses.

Such a job keeps one state per customer: each batch's loans replace all stored loans of the
same customer, and a batch with two loans of a known customer cannot be merged at all, as in
SQL MERGE. Tables left behind by such a job can be reconciled with the complete feature table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import commits
from strata.operators.merge import has_multiple_matches, upsert
from strata.plans import loans as plan
from strata.sources import watermark


def merge_by_customer(spark: SparkSession, rows: DataFrame, path: str, fmt: str) -> bool:
    """MERGE ``rows`` into the table on ``customer_id``, creating it when missing.

    Returns False and leaves the table alone when several rows match one stored row.
    """
    if commits.exists(spark, path):
        target = commits.read(spark, path, fmt)
        if has_multiple_matches(target, rows, ["customer_id"]):
            return False
        rows = upsert(target, rows, ["customer_id"])
    commits.replace(rows, path, fmt=fmt)
    return True


def run_batch(spark: SparkSession, tables: plan.LoanTables, deliveries: dict[str, plan.Delivery],
              batch_ts: dt.datetime) -> None:
    """One run: load bronze, then merge only this batch into silver, features and summary."""
    plan.run_bronze(spark, tables, deliveries, batch_ts)
    in_batch = F.col("process_ts") == F.lit(batch_ts).cast("timestamp")
    silver = {}
    for bronze, path, shape in ((tables.drivers, tables.drivers_silver, plan.drivers_silver),
                                (tables.loans, tables.loans_silver, plan.loans_silver)):
        if not commits.exists(spark, bronze):
            return
        merge_by_customer(spark, shape(commits.read(spark, bronze, tables.fmt).where(in_batch)),
                          path, tables.fmt)
        silver[path] = commits.read(spark, path, tables.fmt).where(in_batch)
    merge_by_customer(spark, plan.loan_features(silver[tables.loans_silver],
                                                silver[tables.drivers_silver]),
                      tables.features, tables.fmt)
    summary = plan.loan_summary(commits.read(spark, tables.features, tables.fmt))
    if commits.exists(spark, tables.summary):
        summary = plan.merge_summary_additively(
            commits.read(spark, tables.summary, tables.fmt), summary)
    commits.replace(summary, tables.summary, fmt=tables.fmt)


def run_schedule(spark: SparkSession, tables: plan.LoanTables,
                 deliveries: dict[str, plan.Delivery], batch_times: Sequence[dt.datetime]) -> None:
    """Run each batch time in order on the driver and loan deliveries."""
    wanted = {name: deliveries[name] for name in (plan.DRIVERS, plan.LOANS)}
    watermark.register(spark, tables.ledger, list(wanted), fmt=tables.fmt)
    for ts in batch_times:
        run_batch(spark, tables, wanted, ts)


def reconcile(full: DataFrame, replayed: DataFrame) -> DataFrame:
    """Rows and loan amounts per customer in both feature tables; a NULL id is one group."""
    tagged = (full.select("customer_id", "loan_amount", F.lit(True).alias("in_full"))
              .unionByName(replayed.select("customer_id", "loan_amount",
                                           F.lit(False).alias("in_full"))))
    in_full = F.col("in_full")
    return tagged.groupBy("customer_id").agg(
        F.count_if(in_full).alias("full_rows"),
        F.count_if(~in_full).alias("replay_rows"),
        F.sum(F.when(in_full, F.col("loan_amount"))).alias("full_amount"),
        F.sum(F.when(~in_full, F.col("loan_amount"))).alias("replay_amount"))
