"""Loan job: incremental bronze loads, silver merges, the feature table and its summary.

Layout (all tables below one root, any file format Spark writes):

* bronze  ``tbl_customer`` (latest row per ``customerId``), ``tbl_customer_driver`` and
  ``tbl_loan_transaction`` (appended batches), each row stamped with ``process_ts``;
* silver  ``tbl_customer_silver``, ``tbl_customer_driver_silver`` (latest row per customer),
  ``tbl_loan_transaction_silver`` (every loan once);
* gold    ``tbl_feature_loan_trx`` and ``tbl_agg_loan_trx`` (for large feature tables, with the
  partial summaries ``tbl_agg_loan_trx_parts``);
* control ``tbl_watermark``, the ledger of the last loaded batch per source.

A batch run at time ``T`` reads the delivery files modified in ``(watermark, T]``,
writes them, and only then advances the source's watermark to ``T``. A run may stop at any
point: every write counts as a whole or not at all (``operators.commits``), and each table
carries the time of the newest batch it holds. The next run starts from there, so no file is
lost or loaded twice, and a stopped batch is loaded again under its own batch time. Silver
stages take every bronze batch newer than their own, and features and summary are only
rewritten when something they are built from has changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.parsing import day_first_date
from strata.operators import commits
from strata.operators.concurrency import run_concurrently
from strata.operators.merge import additive_merge, latest_per_key
from strata.operators.sinks import empty_frame
from strata.sources import watermark
from strata.sources.files import read_csv_incremental
from strata.sources.schemas import CUSTOMER_SCHEMA, LOAN_SCHEMA, RISK_DRIVER_SCHEMA

CUSTOMERS = "bank_customers"
DRIVERS = "risk_drivers"
LOANS = "loan_txns"
SOURCES = (CUSTOMERS, DRIVERS, LOANS)

# Silver defaults for missing risk-driver values (NULL and NaN alike).
DRIVER_DEFAULTS = {"monthly_salary": 1500, "health_score": 100, "current_debt": 0.0,
                   "category": "OTHERS"}
# A filled health score below this marks a risky customer.
RISK_HEALTH_SCORE = 100

CUSTOMER_RENAMES = {"customerId": "customer_id", "firstName": "first_name",
                    "lastName": "last_name", "phone": "phone_number",
                    "address": "customer_address", "is_active": "active_status"}
DRIVER_RENAMES = {"customerId": "customer_id"}
LOAN_RENAMES = {"customerId": "customer_id", "paymentPeriod": "payment_period",
                "loanAmount": "loan_amount", "currencyType": "currency_type",
                "evaluationChannel": "evaluation_channel"}

LOAN_COLUMNS = ("date", "customer_id", "payment_period", "loan_amount", "currency_type",
                "evaluation_channel", "interest_rate")
FEATURE_COLUMNS = (*LOAN_COLUMNS, "monthly_salary", "health_score", "current_debt", "category",
                   "is_risk_customer")
SUMMARY_KEYS = ("date", "payment_period", "currency_type", "evaluation_channel", "category")
SUMMARY_MEASURES = ("total_loan_amount", "avg_loan_amount", "sum_current_debt",
                    "avg_interest_rate", "max_interest_rate", "min_interest_rate",
                    "avg_health_score", "avg_monthly_salary")


@dataclass(frozen=True)
class LoanTables:
    """Paths of the loan job's stored tables below ``root``."""

    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def ledger(self) -> str:
        return self.path("tbl_watermark")

    @property
    def customers(self) -> str:
        return self.path("tbl_customer")

    @property
    def drivers(self) -> str:
        return self.path("tbl_customer_driver")

    @property
    def loans(self) -> str:
        return self.path("tbl_loan_transaction")

    @property
    def customers_silver(self) -> str:
        return self.path("tbl_customer_silver")

    @property
    def drivers_silver(self) -> str:
        return self.path("tbl_customer_driver_silver")

    @property
    def loans_silver(self) -> str:
        return self.path("tbl_loan_transaction_silver")

    @property
    def features(self) -> str:
        return self.path("tbl_feature_loan_trx")

    @property
    def summary(self) -> str:
        return self.path("tbl_agg_loan_trx")

    @property
    def summary_parts(self) -> str:
        return self.path("tbl_agg_loan_trx_parts")

    @property
    def quarantine(self) -> str:
        return self.path("tbl_loan_quarantine")


# --------------------------------------------------------------------------- deliveries


@dataclass(frozen=True)
class Delivery:
    """Where one source's deliveries come from.

    Either a folder of headed CSV files (each file's modification time decides its
    batch) or a DataFrame of delivered rows that already carries the file name and
    modification time in ``source_file`` and ``file_time`` columns.
    """

    name: str
    schema: StructType
    folder: str | None = None
    rows: DataFrame | None = None

    def read(self, spark: SparkSession, after: dt.datetime | None,
             until: dt.datetime | None) -> DataFrame:
        """Delivered rows of files modified in ``(after, until]``, with ``inputFile`` and
        ``file_time``."""
        if self.folder is not None:
            return read_csv_incremental(spark, self.folder, self.schema, after, until,
                                        file_column="inputFile", file_time_column="file_time")
        df = self.rows
        if after is not None:
            df = df.where(F.col("file_time") > F.lit(after))
        if until is not None:
            df = df.where(F.col("file_time") <= F.lit(until))
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        return df.select(*cols, F.col("source_file").alias("inputFile"),
                         F.col("file_time").cast("timestamp").alias("file_time"))


def file_deliveries(customers: str, drivers: str, loans: str) -> dict[str, Delivery]:
    """Deliveries read from three landing folders of CSV files."""
    return {CUSTOMERS: Delivery(CUSTOMERS, CUSTOMER_SCHEMA, folder=customers),
            DRIVERS: Delivery(DRIVERS, RISK_DRIVER_SCHEMA, folder=drivers),
            LOANS: Delivery(LOANS, LOAN_SCHEMA, folder=loans)}


def table_deliveries(customers: DataFrame, drivers: DataFrame,
                     loans: DataFrame) -> dict[str, Delivery]:
    """Deliveries given as landing tables with ``source_file`` and ``file_time`` columns."""
    return {CUSTOMERS: Delivery(CUSTOMERS, CUSTOMER_SCHEMA, rows=customers),
            DRIVERS: Delivery(DRIVERS, RISK_DRIVER_SCHEMA, rows=drivers),
            LOANS: Delivery(LOANS, LOAN_SCHEMA, rows=loans)}


# --------------------------------------------------------------------------- helpers


def _batch_ts(ts: dt.datetime) -> Column:
    return F.lit(ts).cast("timestamp")


def newest_batch(spark: SparkSession, path: str) -> int | None:
    """Time of the newest batch stored at ``path``, in microseconds (None without a table)."""
    last = commits.newest(spark, path)
    return last.marks[0] if last else None


def start_point(spark: SparkSession, tables: LoanTables, source: str, target: str) -> dt.datetime:
    """Where a batch load starts: the source's watermark, moved up to the newest batch
    already in the target.

    A newer batch in the target means an earlier run wrote its rows but stopped before
    advancing the watermark; the ledger is repaired to that batch time first, so the
    files of that batch are not read again whatever this run finds.
    """
    mark = watermark.lookup(spark, tables.ledger, source, tables.fmt)
    stored = newest_batch(spark, target)
    if stored is None or (mark is not None and watermark.to_micros(mark) >= stored):
        return mark
    start = watermark.from_micros(stored)
    watermark.advance(spark, tables.ledger, source, start, tables.fmt)
    return start


# --------------------------------------------------------------------------- bronze


def customers_batch(batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Latest delivered row per ``customerId`` in one batch, stamped with the batch time.

    The latest row has the greatest (file time, file name); exact duplicates collapse;
    rows with a NULL id are all kept.
    """
    latest = latest_per_key(batch, ["customerId"], ["file_time", "inputFile"])
    return latest.drop("file_time").withColumn("process_ts", _batch_ts(batch_ts))


def drivers_batch(batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Delivered risk-driver rows with the constant risk flag ``"False"`` and batch time."""
    return (batch.drop("file_time")
            .withColumn("is_risk_customer", F.lit("False"))
            .withColumn("process_ts", _batch_ts(batch_ts)))


def loans_batch(batch: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Delivered loans with ``date`` parsed strictly as ``dd/MM/yyyy`` and batch time."""
    return (batch.drop("file_time")
            .withColumn("date", day_first_date("date"))
            .withColumn("process_ts", _batch_ts(batch_ts)))


def _load(spark: SparkSession, tables: LoanTables, delivery: Delivery, target: str,
          batch_ts: dt.datetime, store: Callable[[DataFrame, dt.datetime], None]) -> bool:
    """Store the new files of one source; True if rows were found.

    A batch whose write was stopped is stored first, under the batch time it had.
    """
    start = start_point(spark, tables, delivery.name, target)
    stopped = {watermark.from_micros(c.marks[0])
               for c in commits.history(spark, target) if not c.complete}
    found = False
    for time in [*sorted(t for t in stopped if (start is None or t > start) and t < batch_ts),
                 batch_ts]:
        batch = delivery.read(spark, start, time)
        if not batch.isEmpty():
            store(batch, time)
            watermark.advance(spark, tables.ledger, delivery.name, time, tables.fmt)
            start, found = time, True
    return found


def load_customers_bronze(spark: SparkSession, tables: LoanTables, delivery: Delivery,
                          batch_ts: dt.datetime) -> bool:
    """Upsert new customer files into bronze on ``customerId``; True if rows were found."""
    def store(batch: DataFrame, time: dt.datetime) -> None:
        commits.merge(customers_batch(batch, time), tables.customers, "customerId",
                      [watermark.to_micros(time)], tables.fmt)
    return _load(spark, tables, delivery, tables.customers, batch_ts, store)


def append_batch(df: DataFrame, target: str, batch_ts: dt.datetime, fmt: str = "parquet") -> None:
    """Add the shaped rows of one batch to a bronze table."""
    commits.add(df, target, [watermark.to_micros(batch_ts)], fmt)


def load_drivers_bronze(spark: SparkSession, tables: LoanTables, delivery: Delivery,
                        batch_ts: dt.datetime) -> bool:
    """Add new risk-driver files to bronze; True if rows were found."""
    return _load(spark, tables, delivery, tables.drivers, batch_ts, lambda batch, time:
                 append_batch(drivers_batch(batch, time), tables.drivers, time, tables.fmt))


def load_loans_bronze(spark: SparkSession, tables: LoanTables, delivery: Delivery,
                      batch_ts: dt.datetime) -> bool:
    """Add new loan files to bronze; True if rows were found."""
    return _load(spark, tables, delivery, tables.loans, batch_ts, lambda batch, time:
                 append_batch(loans_batch(batch, time), tables.loans, time, tables.fmt))


BRONZE_LOADS = {CUSTOMERS: load_customers_bronze, DRIVERS: load_drivers_bronze,
                LOANS: load_loans_bronze}


# --------------------------------------------------------------------------- silver


def pending(spark: SparkSession, bronze_path: str, silver_path: str,
            fmt: str) -> tuple[DataFrame, int] | None:
    """Bronze rows of batches newer than silver's newest one, and the time of the last of
    them (None if there are none)."""
    newest, done = newest_batch(spark, bronze_path), newest_batch(spark, silver_path)
    if newest is None or newest == done:
        return None
    rows = commits.read(spark, bronze_path, fmt, after=done)
    if done is not None:
        rows = rows.where(F.col("process_ts") > F.timestamp_micros(F.lit(done).cast("long")))
    return rows, newest


def customers_silver(bronze: DataFrame) -> DataFrame:
    """Bronze customer rows with snake-case column names."""
    return bronze.withColumnsRenamed(CUSTOMER_RENAMES)


def drivers_silver(bronze: DataFrame) -> DataFrame:
    """Fill missing driver values, then flag customers whose filled score is below 100."""
    filled = bronze.fillna(DRIVER_DEFAULTS)
    return (filled.withColumn("is_risk_customer",
                              F.when(F.col("health_score") < RISK_HEALTH_SCORE, F.lit("True"))
                              .otherwise(F.lit("False")))
            .withColumnsRenamed(DRIVER_RENAMES))


def loans_silver(bronze: DataFrame) -> DataFrame:
    """Bronze loan rows with snake-case column names."""
    return bronze.withColumnsRenamed(LOAN_RENAMES)


def _upsert_pending(spark: SparkSession, tables: LoanTables, bronze_path: str, silver_path: str,
                    shape: Callable[[DataFrame], DataFrame]) -> bool:
    found = pending(spark, bronze_path, silver_path, tables.fmt)
    if found is None:
        return False
    rows, newest = found
    latest = latest_per_key(shape(rows), ["customer_id"], ["process_ts", "inputFile"])
    commits.merge(latest, silver_path, "customer_id", [newest], tables.fmt)
    return True


def run_customers_silver(spark: SparkSession, tables: LoanTables) -> bool:
    """Upsert every pending bronze customer batch into silver on ``customer_id``."""
    return _upsert_pending(spark, tables, tables.customers, tables.customers_silver,
                           customers_silver)


def run_drivers_silver(spark: SparkSession, tables: LoanTables) -> bool:
    """Fill, flag and upsert every pending bronze driver batch (latest row per customer)."""
    return _upsert_pending(spark, tables, tables.drivers, tables.drivers_silver, drivers_silver)


def run_loans_silver(spark: SparkSession, tables: LoanTables) -> bool:
    """Add every pending bronze loan batch to silver once; loans never replace loans."""
    found = pending(spark, tables.loans, tables.loans_silver, tables.fmt)
    if found is None:
        return False
    rows, newest = found
    commits.add(loans_silver(rows), tables.loans_silver, [newest], tables.fmt)
    return True


# --------------------------------------------------------------------------- gold


def loan_features(loans: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every silver loan with its customer's current risk drivers (NULL when none).

    The driver table holds one row per customer, so the left join never multiplies
    loans. A customer with very many loans is a hot key on the loan side only; AQE
    splits that partition and replicates the single matching driver row.
    """
    drv = (drivers.where(F.col("customer_id").isNotNull())
           .select("customer_id", "monthly_salary", "health_score", "current_debt",
                   "category", "is_risk_customer"))
    return loans.join(drv, "customer_id", "left").select(*FEATURE_COLUMNS)


def loan_summary(features: DataFrame) -> DataFrame:
    """Sums, means and extremes per (date, period, currency, channel, category)."""
    return features.groupBy(*SUMMARY_KEYS).agg(
        F.sum("loan_amount").alias("total_loan_amount"),
        F.avg("loan_amount").alias("avg_loan_amount"),
        F.sum("current_debt").alias("sum_current_debt"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        F.max("interest_rate").alias("max_interest_rate"),
        F.min("interest_rate").alias("min_interest_rate"),
        F.avg("health_score").alias("avg_health_score"),
        F.avg("monthly_salary").alias("avg_monthly_salary"),
    )


def partial_summary(features: DataFrame, *keys: str) -> DataFrame:
    """Sums, counts and extremes of each group, from which ``merged_summary`` makes the summary."""
    means = ("loan_amount", "interest_rate", "health_score", "monthly_salary")
    return features.groupBy(*keys, *SUMMARY_KEYS).agg(
        *[F.sum(c).alias(f"sum_{c}") for c in (*means, "current_debt")],
        *[F.count(c).alias(f"n_{c}") for c in means],
        F.max("interest_rate").alias("max_interest_rate"),
        F.min("interest_rate").alias("min_interest_rate"))


def merged_summary(parts: DataFrame) -> DataFrame:
    """``loan_summary`` of all features whose partial summaries are given."""
    mean = lambda c: F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"avg_{c}")
    return parts.groupBy(*SUMMARY_KEYS).agg(
        F.sum("sum_loan_amount").alias("total_loan_amount"), mean("loan_amount"),
        F.sum("sum_current_debt").alias("sum_current_debt"), mean("interest_rate"),
        F.max("max_interest_rate").alias("max_interest_rate"),
        F.min("min_interest_rate").alias("min_interest_rate"),
        mean("health_score"), mean("monthly_salary"))


def merge_summary_additively(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add a new summary into a stored one: matched groups add every measure."""
    return additive_merge(stored, new, SUMMARY_KEYS, SUMMARY_MEASURES)


def _no_drivers(spark: SparkSession) -> DataFrame:
    """An empty silver driver table, for loans that arrive before any driver."""
    return drivers_silver(empty_frame(spark, RISK_DRIVER_SCHEMA)
                          .withColumn("process_ts", F.lit(None).cast("timestamp")))


def _newer(spark: SparkSession, path: str, mark: int, table: DataFrame, fmt: str) -> DataFrame:
    """Rows of the silver ``table`` stored at ``path`` from batches after the time ``mark``."""
    if (newest_batch(spark, path) or 0) <= mark:
        return table.where("false")
    rows = commits.read(spark, path, fmt, after=mark)
    return rows.where(F.col("process_ts") > F.timestamp_micros(F.lit(mark).cast("long")))


def run_features(spark: SparkSession, tables: LoanTables) -> bool:
    """Bring the feature table up to date with silver; False if nothing had changed.

    The table's marks are the newest loan batch and the newest driver batch it includes. On a
    refresh, only buckets with new loans or changed drivers since then are read and rewritten.
    Their stored rows hold the loans already, so only new loans are read from silver.
    """
    loan_mark = newest_batch(spark, tables.loans_silver)
    if loan_mark is None:
        return False
    driver_mark = newest_batch(spark, tables.drivers_silver)
    marks = (loan_mark, driver_mark or 0)
    stored = commits.newest(spark, tables.features)
    if stored and stored.marks == marks:
        return False
    drivers = (_no_drivers(spark) if driver_mark is None
               else commits.read(spark, tables.drivers_silver, tables.fmt))
    loans = commits.read(spark, tables.loans_silver, tables.fmt)
    if stored is None:
        commits.replace(loan_features(loans, drivers), tables.features, marks, tables.fmt)
        return True
    added = _newer(spark, tables.loans_silver, stored.marks[0], loans, tables.fmt)
    changed = _newer(spark, tables.drivers_silver, stored.marks[1], drivers, tables.fmt)
    commits.rewrite(
        tables.features, "customer_id",
        added.select("customer_id").union(changed.where("customer_id is not null").select("customer_id")),
        lambda known, in_buckets: loan_features(
            known.select(*LOAN_COLUMNS).union(added.select(*LOAN_COLUMNS)), in_buckets(drivers)),
        marks, tables.fmt)
    return True


def _current_summary(spark: SparkSession, tables: LoanTables, features: commits.Commit) -> DataFrame:
    """The summary of the stored features.

    With features in buckets, each bucket's partial summary is stored, and only buckets rewritten
    since then are read again. The summary is merged from these much smaller tables, so minima,
    maxima and means are right without reading the features of unchanged buckets.
    """
    buckets, folders = commits.layout(spark, tables.features)
    if not buckets:
        return loan_summary(commits.read(spark, tables.features, tables.fmt))
    known = commits.newest(spark, tables.summary_parts)
    same = known is not None and known.marks[1] == buckets
    changed = [bucket for bucket, rows in folders.items()
               if not same or any(commit.number > known.marks[0] for commit, _ in rows)]
    if changed:
        rows = commits.read(spark, tables.features, tables.fmt, buckets=changed)
        name = f"of_{buckets}"
        parts = partial_summary(rows.withColumn(name, commits.bucket_of("customer_id", buckets)), name)
        store = commits.replace_buckets if same else commits.replace
        store(parts, tables.summary_parts, [features.number, buckets], tables.fmt)
    return merged_summary(commits.read(spark, tables.summary_parts, tables.fmt))


def run_summary(spark: SparkSession, tables: LoanTables, additive: bool = False) -> bool:
    """Rewrite the summary from the feature table, or add it into the stored one.

    The summary's mark is the version of the feature table that it holds, so no version is
    added twice. Returns False if the summary was up to date.
    """
    features = commits.newest(spark, tables.features)
    stored = commits.newest(spark, tables.summary)
    if features is None or (stored and stored.marks == (features.number,)):
        return False
    summary = _current_summary(spark, tables, features)
    if additive and stored:
        summary = merge_summary_additively(commits.read(spark, tables.summary, tables.fmt), summary)
    commits.replace(summary, tables.summary, [features.number], tables.fmt)
    return True


# --------------------------------------------------------------------------- batch runs


def register_sources(spark: SparkSession, tables: LoanTables,
                     seed: dt.datetime = watermark.EPOCH) -> None:
    watermark.register(spark, tables.ledger, SOURCES, seed, tables.fmt)


def run_bronze(spark: SparkSession, tables: LoanTables, deliveries: dict[str, Delivery],
               batch_ts: dt.datetime) -> dict[str, bool]:
    """The incremental bronze loads of the given sources (independent, concurrent)."""
    return run_concurrently({
        name: lambda name=name: BRONZE_LOADS[name](spark, tables, deliveries[name], batch_ts)
        for name in deliveries})


def run_silver(spark: SparkSession, tables: LoanTables) -> None:
    """The three silver stages (independent, concurrent)."""
    run_concurrently({
        CUSTOMERS: lambda: run_customers_silver(spark, tables),
        DRIVERS: lambda: run_drivers_silver(spark, tables),
        LOANS: lambda: run_loans_silver(spark, tables),
    })


def run_batch(spark: SparkSession, tables: LoanTables, deliveries: dict[str, Delivery],
              batch_ts: dt.datetime, additive_summary: bool = False,
              gold: bool = True) -> dict[str, bool]:
    """One scheduled run: bronze loads, silver stages and, with ``gold``, features and summary.

    Only the sources in ``deliveries`` are loaded.
    """
    found = run_bronze(spark, tables, deliveries, batch_ts)
    run_silver(spark, tables)
    if gold:
        run_features(spark, tables)
        run_summary(spark, tables, additive_summary)
    return found


def run_schedule(spark: SparkSession, tables: LoanTables, deliveries: dict[str, Delivery],
                 batch_times: Sequence[dt.datetime], seed: dt.datetime = watermark.EPOCH,
                 additive_summary: bool = False, gold: bool = True) -> None:
    """Register the sources (seeded at ``seed``) and run each batch time in order."""
    register_sources(spark, tables, seed)
    for ts in batch_times:
        run_batch(spark, tables, deliveries, ts, additive_summary, gold)


def run_bronze_schedule(spark: SparkSession, tables: LoanTables, delivery: Delivery,
                        batch_times: Sequence[dt.datetime],
                        seed: dt.datetime = watermark.EPOCH) -> None:
    """Register one source and run only its bronze load for each batch time."""
    watermark.register(spark, tables.ledger, [delivery.name], seed, tables.fmt)
    for ts in batch_times:
        BRONZE_LOADS[delivery.name](spark, tables, delivery, ts)
