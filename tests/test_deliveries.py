"""Ledger times, customer versions and quarantine, with rows made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.plans import customers as customer_plan
from strata.queries import loans
from strata.sources import watermark

UTC = dt.timezone.utc


@pytest.fixture
def new_york():
    before = os.environ["TZ"]
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ["TZ"] = before
    time.tzset()


def test_other_sources_keep_their_time_in_a_repeated_hour(spark, scratch, new_york):
    ledger = f"{scratch}/ledger"
    repeated = [dt.datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)]
    watermark.register(spark, ledger, ["first"], repeated[0])
    watermark.register(spark, ledger, ["second"], repeated[1])
    watermark.advance(spark, ledger, "other", dt.datetime(2025, 1, 1, tzinfo=UTC))
    watermark.advance(spark, ledger, "second", dt.datetime(2025, 1, 1, tzinfo=UTC))
    times = {row.process: row.seconds for row in watermark.read_ledger(spark, ledger).select(
        "process", F.unix_seconds("process_timestamp").alias("seconds")).collect()}
    assert times == {"first": repeated[0].timestamp(),
                     "second": dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp()}


def test_versions_of_one_file_time_are_compared_in_order(spark):
    day = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [("C1", phone, file, time_) for phone, file, time_ in [
        ("1", "a", day), ("2", "b", day), ("3", "c", day + dt.timedelta(days=1))]]
    customers = spark.createDataFrame(
        rows, "customerId string, phone string, source_file string, file_time timestamp")
    for column in set(customer_plan.TRACKED) - {"phone"}:
        customers = customers.withColumn(column, F.lit("same"))
    changes = customer_plan.attribute_changes(customer_plan.customer_versions(customers))
    assert [tuple(row) for row in changes.collect()] == [("C1", "phone", 2)]


def test_every_delivery_is_scheduled(spark, scratch):
    for name, day in (("bank_customers", 1), ("risk_drivers", 2), ("loan_txns", 3)):
        spark.createDataFrame([(dt.datetime(2026, 5, day, tzinfo=UTC),)],
                              "file_time timestamp").write.parquet(f"{scratch}/{name}.parquet")
    last = loans.BATCH_TIMES[-1]
    assert loans.later_batch(spark, scratch, last) == [dt.datetime(2026, 5, 3, tzinfo=UTC)]
    assert loans.later_batch(spark, scratch, dt.datetime(2027, 1, 1, tzinfo=UTC)) == []
