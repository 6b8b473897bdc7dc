"""Customer history and identity queries over the landing ``bank_customers`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators import sinks
from strata.plans import customers as plan
from strata.plans import exposure
from strata.session import configure, scratch_path
from strata.sources.tables import landing_table

REPORTING_MONTH = dt.date(2024, 12, 1)


def customer_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer history table and return it."""
    configure(spark)
    out = scratch_path(spark, "customer-history")
    sinks.overwrite(plan.customer_history(landing_table(spark, base_dir, "bank_customers")), out)
    return sinks.read_table(spark, out)


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.identity_clusters(landing_table(spark, base_dir, "bank_customers"))


def customer_attribute_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    versions = plan.customer_versions(landing_table(spark, base_dir, "bank_customers"))
    return plan.attribute_changes(versions)


def customer_golden_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the master record per person and the map of customer ids to persons."""
    configure(spark)
    customers = landing_table(spark, base_dir, "bank_customers")
    out = scratch_path(spark, "customer-master")
    sinks.overwrite(plan.identity_clusters(customers), f"{out}/persons")
    persons = sinks.read_table(spark, f"{out}/persons")
    sinks.overwrite(plan.golden_records(customers, persons), f"{out}/records")
    return sinks.read_table(spark, f"{out}/records")


def customer_group_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each group of connected customers still owes after the reporting month."""
    configure(spark)
    return exposure.group_exposure(landing_table(spark, base_dir, "loan_txns"),
                                   landing_table(spark, base_dir, "bank_customers"), REPORTING_MONTH)
