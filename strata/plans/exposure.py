"""What groups of connected customers still owe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import day_first_date
from strata.functions.text import unicode_trim
from strata.plans.customers import identity_clusters


def customer_key(name: str) -> Column:
    return F.upper(unicode_trim(name))


def outstanding_loans(loans: DataFrame, month: dt.date) -> DataFrame:
    """Loans dated up to ``month`` with principal due after it, and how much that is (``owed``).

    Loans are repaid in equal monthly instalments, the first one in the month after the loan.
    """
    start = F.trunc(day_first_date("date"), "month")
    paid = F.months_between(F.lit(month), "start").cast("int")
    finite = " AND ".join(f"{c} < double('infinity')" for c in ("loanAmount", "interest_rate"))
    left = F.col("n") - F.col("paid")
    growth = F.log1p(F.col("interest_rate") / 1200)
    # After k of n instalments (1 - v^(n-k)) / (1 - v^n) of the loan is left, with v = 1 / (1 + rate).
    share = F.when(growth == 0, left / F.col("n")).otherwise(
        F.expm1(-left * growth) / F.expm1(-F.col("n") * growth))
    return (loans.select(customer_key("customerId").alias("customerId"), "currencyType", "loanAmount",
                         "interest_rate", F.col("paymentPeriod").alias("n"), start.alias("start"))
            .where(f"loanAmount > 0 AND interest_rate >= 0 AND n >= 1 AND {finite}")
            .withColumn("paid", paid).where("paid >= 0 AND paid < n")
            .select("customerId", "currencyType", (F.col("loanAmount") * share).alias("owed")))


def group_exposure(loans: DataFrame, customers: DataFrame, month: dt.date) -> DataFrame:
    """Per group of connected customers and currency: what is still owed after ``month``, and its
    share of all that is owed in that currency.

    Customers are connected through e-mail addresses and phone numbers. Those that no customer row
    names are groups of their own, and loans without a customer form the NULL group.
    """
    people = customers.withColumn("customerId", customer_key("customerId"))
    groups = identity_clusters(people).select("customerId", "cluster_id")
    owed = (outstanding_loans(loans, month).groupBy("customerId", "currencyType")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("owed").alias("owed")))
    exposure = (owed.join(groups, "customerId", "left")
                .groupBy(F.coalesce("cluster_id", "customerId").alias("group_id"), "currencyType")
                .agg(F.count("customerId").alias("customers"), F.sum("loans").alias("loans"),
                     F.sum("owed").alias("exposure")))
    totals = (exposure.groupBy(F.col("currencyType").alias("currency"))
              .agg(F.sum("exposure").alias("total")))
    return (exposure.join(totals, F.col("currencyType").eqNullSafe(F.col("currency")))
            .select("group_id", "currencyType", "customers", "loans", "exposure",
                    (F.col("exposure") / F.col("total")).alias("share")))
