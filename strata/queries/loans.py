"""Loan queries over the landing ``bank_customers``, ``risk_drivers`` and ``loan_txns`` tables.

The landing tables carry each delivered row's file name and file modification time
(``source_file``, ``file_time``), so the incremental job can run on them directly:
a batch at time ``T`` takes the rows of files modified in ``(watermark, T]``, exactly
as it takes files from a landing folder. Stored tables go to a new folder below the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import commits, sinks
from strata.plans import loan_audits as audits
from strata.plans import loan_replay
from strata.plans import loans as plan
from strata.session import configure, scratch_path
from strata.sources.tables import landing_table
from strata.sources.watermark import EPOCH

UTC = dt.timezone.utc

# The schedule the queries replay: one run per quarter end, and one more for files that
# arrived since. The ledger starts at the epoch, so that every delivered file is loaded.
BATCH_TIMES = (
    dt.datetime(2024, 4, 1, tzinfo=UTC),
    dt.datetime(2024, 7, 1, tzinfo=UTC),
    dt.datetime(2024, 10, 1, tzinfo=UTC),
    dt.datetime(2025, 1, 1, tzinfo=UTC),
)
MISSING_MEASURE = "health_score"


def deliveries(spark: SparkSession, base_dir: str) -> dict[str, plan.Delivery]:
    return plan.table_deliveries(landing_table(spark, base_dir, plan.CUSTOMERS),
                                 landing_table(spark, base_dir, plan.DRIVERS),
                                 landing_table(spark, base_dir, plan.LOANS))


def later_batch(spark: SparkSession, base_dir: str, last: dt.datetime) -> list[dt.datetime]:
    """A batch time that covers all files newer than ``last``, if there are any."""
    newest = max((landing_table(spark, base_dir, name)
                  .agg(F.unix_micros(F.max(F.col("file_time").cast("timestamp")))).first()[0] or 0)
                 for name in plan.SOURCES)
    time = EPOCH + dt.timedelta(microseconds=newest)
    return [time] if time > last else []


def run_scheduled(spark: SparkSession, base_dir: str, sources: Sequence[str] = plan.SOURCES,
                  batch_times: Sequence[dt.datetime] = BATCH_TIMES, additive_summary: bool = False,
                  gold: bool = False) -> plan.LoanTables:
    """Run the batch schedule over the landing tables of ``sources`` into new tables."""
    configure(spark)
    tables = plan.LoanTables(scratch_path(spark, "loans"))
    delivered = deliveries(spark, base_dir)
    plan.run_schedule(spark, tables, {name: delivered[name] for name in sources},
                      [*batch_times, *later_batch(spark, base_dir, batch_times[-1])],
                      additive_summary=additive_summary, gold=gold)
    return tables


def loan_customers_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return commits.read(spark, run_scheduled(spark, base_dir, [plan.CUSTOMERS]).customers_silver)


def loan_drivers_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return commits.read(spark, run_scheduled(spark, base_dir, [plan.DRIVERS]).drivers_silver)


def loan_transactions_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return commits.read(spark, run_scheduled(spark, base_dir, [plan.LOANS]).loans_silver)


def loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = run_scheduled(spark, base_dir, [plan.DRIVERS, plan.LOANS], gold=True)
    return commits.read(spark, tables.features)


def loan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = run_scheduled(spark, base_dir, [plan.DRIVERS, plan.LOANS], gold=True)
    return commits.read(spark, tables.summary)


def loan_summary_additive_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary after two runs whose summaries are merged additively into the stored one."""
    first, last = BATCH_TIMES[0], BATCH_TIMES[-1]
    times = [first, *(later_batch(spark, base_dir, last) or [last])]
    tables = run_scheduled(spark, base_dir, [plan.DRIVERS, plan.LOANS], times,
                           additive_summary=True, gold=True)
    return commits.read(spark, tables.summary)


def loan_compat_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging loans by customer loses: each customer's loans in a job that does so,
    beside those in the complete feature table."""
    times = [*BATCH_TIMES, *later_batch(spark, base_dir, BATCH_TIMES[-1])]
    full = run_scheduled(spark, base_dir, [plan.DRIVERS, plan.LOANS], gold=True)
    replayed = plan.LoanTables(scratch_path(spark, "loans-replay"))
    loan_replay.run_schedule(spark, replayed, deliveries(spark, base_dir), times)
    return loan_replay.reconcile(commits.read(spark, full.features),
                                 commits.read(spark, replayed.features))


def load_counts_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = run_scheduled(spark, base_dir, [plan.LOANS])
    return audits.load_counts_audit(commits.read(spark, tables.loans))


def customer_loan_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = run_scheduled(spark, base_dir)
    return audits.customer_loan_profile(commits.read(spark, tables.loans_silver),
                                        commits.read(spark, tables.customers_silver),
                                        commits.read(spark, tables.drivers_silver))


def customer_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the most delivered customer id (a stand-in for a support request)."""
    configure(spark)
    customers = landing_table(spark, base_dir, plan.CUSTOMERS)
    return audits.customer_key_lookup(customers, audits.most_delivered_customer(customers))


def driver_missing_values_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.driver_missing_values_audit(landing_table(spark, base_dir, plan.DRIVERS),
                                              MISSING_MEASURE)


def customer_duplicate_keys_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.customer_duplicate_keys_audit(landing_table(spark, base_dir, plan.CUSTOMERS))


def loans_without_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.loans_without_customer(landing_table(spark, base_dir, plan.LOANS),
                                         landing_table(spark, base_dir, plan.CUSTOMERS))


def loan_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write loadable loans to bronze and rejected ones to quarantine; return the rejected."""
    configure(spark)
    tables = plan.LoanTables(scratch_path(spark, "loans-quarantine"))
    accepted, rejected = audits.split_quarantine(landing_table(spark, base_dir, plan.LOANS))
    now = dt.datetime.now(UTC)
    bronze = plan.loans_batch(accepted.withColumnRenamed("source_file", "inputFile"), now)
    plan.append_batch(bronze, tables.loans, now)
    sinks.overwrite(rejected, tables.quarantine)
    return sinks.read_table(spark, tables.quarantine)


def loan_monthly_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.loan_monthly_portfolio(landing_table(spark, base_dir, plan.LOANS))


def loan_amount_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.loan_amount_percentiles_approx(landing_table(spark, base_dir, plan.LOANS))


def loan_repayment_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.loan_repayment_calendar(landing_table(spark, base_dir, plan.LOANS))


def loan_risk_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return audits.loan_risk_migration(landing_table(spark, base_dir, plan.LOANS),
                                      landing_table(spark, base_dir, plan.DRIVERS))


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the most delivered customer (a stand-in for a request) from the loan job's tables."""
    tables = run_scheduled(spark, base_dir, gold=True)
    customers = landing_table(spark, base_dir, plan.CUSTOMERS)
    request = spark.range(1).select(audits.most_delivered_customer(customers)).first()[0]
    return audits.erase_customers(spark, tables, [request])
