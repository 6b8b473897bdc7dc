"""Checks and reports over the delivered loan-job rows and its stored tables.

Audits read the landing rows as delivered (text ids, ``dd/MM/yyyy`` text dates) so
that they show what a load will see before it cleans anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import day_first_date
from strata.functions.text import unicode_trim
from strata.operators import commits
from strata.operators.sinks import cut_lineage
from strata.plans.loans import RISK_HEALTH_SCORE, LoanTables, run_summary

DRIVER_MEASURES = ("monthly_salary", "health_score", "current_debt", "category")

# Quarantine reasons, tested in this order; the first that applies is recorded.
BAD_DATE = "bad_date"
MISSING_CUSTOMER = "missing_customer"
BAD_AMOUNT = "bad_amount"


def customer_key_lookup(customers: DataFrame, key: str | Column) -> DataFrame:
    """Every delivered customer row whose ``customerId`` equals ``key`` exactly."""
    value = key if isinstance(key, Column) else F.lit(key)
    return customers.where(F.col("customerId") == value)


def most_delivered_customer(customers: DataFrame) -> Column:
    """A scalar subquery: the non-NULL id with the most delivered rows (ties: smallest)."""
    counts = (customers.where(F.col("customerId").isNotNull())
              .groupBy("customerId").agg(F.count(F.lit(1)).alias("n")))
    return counts.agg(F.min_by("customerId", F.struct(-F.col("n"), F.col("customerId")))).scalar()


def driver_missing_values_audit(drivers: DataFrame, column: str) -> DataFrame:
    """Risk-driver rows whose ``column`` is NULL (NaN is a value, not missing)."""
    if column not in DRIVER_MEASURES:
        raise ValueError(f"{column!r} is not one of {DRIVER_MEASURES}")
    return drivers.where(F.col(column).isNull())


def customer_duplicate_keys_audit(customers: DataFrame) -> DataFrame:
    """Customer ids (NULL included) delivered in more than one row, with their counts."""
    return (customers.groupBy("customerId").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def load_counts_audit(bronze_loans: DataFrame) -> DataFrame:
    """Bronze loan rows per (source file, load batch)."""
    return bronze_loans.groupBy("inputFile", "process_ts").agg(F.count(F.lit(1)).alias("row_count"))


def loans_without_customer(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered loans whose ``customerId`` matches no delivered customer row exactly.

    The probe side is the distinct delivered ids; NULL ids never match, so loans with
    a NULL id are always listed.
    """
    known = customers.select("customerId").where(F.col("customerId").isNotNull()).distinct()
    return loans.join(known, "customerId", "left_anti").select(*loans.columns)


def quarantine_reason(loans: DataFrame) -> Column:
    """The first rejection reason of a delivered loan row, or NULL if it is loadable."""
    return (F.when(F.col("date").isNotNull() & day_first_date("date").isNull(), F.lit(BAD_DATE))
            .when(F.col("customerId").isNull(), F.lit(MISSING_CUSTOMER))
            .when(F.col("loanAmount").isNull() | (F.col("loanAmount") < 0), F.lit(BAD_AMOUNT)))


def split_quarantine(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows with their ``reason``)."""
    tagged = loans.withColumn("reason", quarantine_reason(loans))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def loan_monthly_portfolio(loans: DataFrame) -> DataFrame:
    """Monthly loan count and volume per currency, with a running total over months.

    The running total's window holds one row per month of a currency, so its size
    is bounded by the calendar, not by the number of loans.
    """
    dated = loans.withColumn("__day", day_first_date("date")).where(F.col("__day").isNotNull())
    monthly = (dated.groupBy(F.trunc("__day", "month").alias("month"), "currencyType")
               .agg(F.count(F.lit(1)).alias("loan_count"), F.sum("loanAmount").alias("total_amount")))
    w = (Window.partitionBy("currencyType").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total",
                              F.sum(F.coalesce("total_amount", F.lit(0.0))).over(w))


def loan_amount_percentiles_approx(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amounts per currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error at
    most n / accuracy), combined map-side, so a hot currency costs no more memory.
    """
    agg = (loans.groupBy("currencyType")
           .agg(F.count("loanAmount").alias("n"),
                F.percentile_approx("loanAmount", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return agg.where(F.col("n") > 0).select(
        "currencyType", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def customer_loan_profile(loans: DataFrame, customers: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per (customer, currency): loan count, amount, first and last loan date, and the
    customer's current active status and risk flag from the silver tables."""
    per_currency = (loans.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "currency_type")
                    .agg(F.count(F.lit(1)).alias("loan_count"),
                         F.sum("loan_amount").alias("total_loan_amount"),
                         F.min("date").alias("first_loan_date"),
                         F.max("date").alias("last_loan_date")))
    status = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "active_status")
    risk = drivers.where(F.col("customer_id").isNotNull()).select("customer_id", "is_risk_customer")
    return (per_currency.join(status, "customer_id", "left").join(risk, "customer_id", "left")
            .select("customer_id", "currency_type", "loan_count", "total_loan_amount",
                    "first_loan_date", "last_loan_date", "active_status", "is_risk_customer"))


def loan_repayment_calendar(loans: DataFrame) -> DataFrame:
    """Principal and interest due per month and currency when every loan is repaid in equal
    monthly instalments, the first one in the month after the loan.

    Loans with an unreadable date, no amount, no period or a negative rate are left out.
    What falls due is proportional to the amount lent, so loans of the same month, currency,
    period and rate are added up before they are spread over their months.
    """
    month = F.trunc(day_first_date("date"), "month")
    plans = (loans.select(month.alias("start"), "currencyType", F.col("paymentPeriod").alias("n"),
                          (F.col("interest_rate") / 1200).alias("rate"), "loanAmount")
             .where("start IS NOT NULL AND loanAmount > 0 AND n >= 1 AND rate >= 0")
             .groupBy("start", "currencyType", "n", "rate")
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("loanAmount").alias("amount")))
    due = plans.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n"))))
    # With growth = ln(1 + rate), (1 + rate)^-k is exp(-k * growth). expm1 and log1p keep
    # small rates exact.
    growth = F.log1p("rate")
    instalment = F.when(F.col("rate") == 0, F.col("amount") / F.col("n")).otherwise(
        F.col("amount") * F.col("rate") / -F.expm1(-F.col("n") * growth))
    interest_share = -F.expm1((F.col("i") - 1 - F.col("n")) * growth)
    return (due.groupBy(F.add_months("start", F.col("i")).alias("month"), "currencyType")
            .agg(F.sum("loans").alias("instalments"),
                 F.sum(instalment * (1 - interest_share)).alias("principal_due"),
                 F.sum(instalment * interest_share).alias("interest_due")))


def loan_risk_migration(loans: DataFrame, drivers: DataFrame) -> DataFrame:
    """Loans per currency by the borrower's risk on the loan date and the latest known risk.

    A borrower's risk on a day is that of their newest driver row dated then or earlier, and
    NULL without one. Both sides are first reduced to one row per customer and date (loans
    also by currency), so a window holds at most a customer's days, however many rows they have.
    """
    lent = (loans.select("customerId", day_first_date("date").alias("day"), "currencyType",
                         "loanAmount")
            .where(F.col("day").isNotNull()).groupBy("customerId", "day", "currencyType")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("loanAmount").alias("amount")))
    risky = F.coalesce(F.col("health_score") < RISK_HEALTH_SCORE, F.lit(False))
    known = (drivers.select("customerId", day_first_date("date").alias("day"),
                            F.struct("file_time", "source_file", risky.alias("risky")).alias("last"))
             .where(F.col("day").isNotNull() & F.col("customerId").isNotNull())
             .groupBy("customerId", "day").agg(F.max("last").alias("last"))
             .select("customerId", "day", F.when(F.col("last.risky"), "True").otherwise("False")
                     .alias("risk")))
    days = Window.partitionBy("customerId").orderBy("day")
    latest = F.last("risk", ignorenulls=True)
    return (lent.unionByName(known, allowMissingColumns=True)
            .select("currencyType", "loans", "amount",
                    latest.over(days).alias("risk_at_loan"),
                    latest.over(days.rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)).alias("risk_now"))
            .where(F.col("loans").isNotNull())
            .groupBy("currencyType", "risk_at_loan", "risk_now")
            .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("total_amount")))


def erase_customers(spark: SparkSession, tables: LoanTables, customers: Sequence[str]) -> DataFrame:
    """Remove customers from every stored table of the loan job; count what each table lost.

    Ids are compared without surrounding white space and case. Each table keeps its mark of
    the newest batch, and the watermarks stay, so later runs do not bring the rows back.

    Replaced versions of the tables still hold the customers. Those that this process wrote are
    deleted. Versions of earlier runs are only named, in an error that takes the place of the
    result: delete them, then call this again.
    """
    wanted = (spark.createDataFrame([(c,) for c in customers], "customer_id string")
              .select(F.upper(unicode_trim("customer_id")).alias("customer_id")).distinct())
    removed = []
    erased = (tables.customers, tables.drivers, tables.loans, tables.customers_silver,
              tables.drivers_silver, tables.loans_silver, tables.features)
    for path in erased:
        rows = commits.read(spark, path, tables.fmt)
        column = next(c for c in ("customerId", "customer_id") if c in rows.columns)
        owner = F.upper(unicode_trim(rows[column]))
        found = (rows.select(owner.alias("customer_id")).join(wanted, "customer_id", "left_semi")
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_removed")))
        removed.append(cut_lineage(
            wanted.join(found, "customer_id", "left")
            .select("customer_id", F.lit(path.rsplit("/", 1)[-1]).alias("table_name"),
                    F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"))))
        kept = rows.join(wanted, owner == wanted["customer_id"], "left_anti")
        commits.replace(kept, path, commits.newest(spark, path).marks, tables.fmt)
    run_summary(spark, tables)
    left = [folder for path in (*erased, tables.summary, tables.summary_parts) for folder in commits.drop_replaced(spark, path)]
    if left:
        raise RuntimeError("replaced versions may hold erased customers; delete " + ", ".join(left))
    return reduce(DataFrame.unionByName, removed)
