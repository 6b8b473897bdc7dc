"""Incremental loan runs on small hand-built deliveries (made up for the tests)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import commits
from strata.plans import loan_replay
from strata.plans import loans as plan
from strata.plans.loan_audits import erase_customers
from strata.sources import watermark
from strata.sources.schemas import LOAN_SCHEMA

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 2, 1, tzinfo=UTC)
T2 = dt.datetime(2024, 3, 1, tzinfo=UTC)
EARLY = dt.datetime(2024, 1, 10, tzinfo=UTC)
MID = dt.datetime(2024, 2, 10, tzinfo=UTC)

CUSTOMER_COLS = ("customerId string, firstName string, lastName string, phone string, "
                 "email string, gender string, address string, is_active string, "
                 "source_file string, file_time timestamp")
DRIVER_COLS = ("date string, customerId string, monthly_salary int, health_score int, "
               "current_debt double, category string, source_file string, file_time timestamp")
LOAN_COLS = ("date string, customerId string, paymentPeriod int, loanAmount double, "
             "currencyType string, evaluationChannel string, interest_rate double, "
             "source_file string, file_time timestamp")


def _customer(cid, phone, f, t):
    return (cid, "Ann", "Lee", phone, "a@x.example", "F", "1 Road", "True", f, t)


def _loan(cid, amount, f, t):
    return ("05/01/2024", cid, 12, amount, "USD", "ONLINE", 5.0, f, t)


def _driver(cid, score, f, t):
    return ("05/01/2024", cid, 2000, score, 10.0, "SALARIED", f, t)


def _deliveries(spark, customers, drivers, loans):
    return plan.table_deliveries(spark.createDataFrame(customers, CUSTOMER_COLS),
                                 spark.createDataFrame(drivers, DRIVER_COLS),
                                 spark.createDataFrame(loans, LOAN_COLS))


@pytest.fixture(scope="module")
def two_batches(spark):
    customers = [_customer("CUS1", "111", "c1.csv", EARLY), _customer("CUS2", "222", "c1.csv", EARLY),
                 _customer("CUS1", "999", "c2.csv", MID)]
    drivers = [_driver("CUS1", 99, "d1.csv", EARLY), _driver("CUS2", None, "d1.csv", EARLY),
               _driver("CUS3", 100, "d1.csv", EARLY)]
    loans = [_loan("CUS1", 100.0, "l1.csv", EARLY), _loan("CUS2", 50.0, "l1.csv", EARLY),
             _loan("CUS1", 70.0, "l2.csv", MID), _loan("CUS1", 30.0, "l2.csv", MID),
             _loan("CUS2", 20.0, "l2.csv", MID)]
    return _deliveries(spark, customers, drivers, loans)


def _tables(scratch):
    return plan.LoanTables(os.path.join(scratch, "lake"))


def test_corrected_schedule_keeps_every_loan(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    assert commits.read(spark, tables.loans_silver).count() == 5
    features = commits.read(spark, tables.features)
    assert features.count() == 5
    # A driver delivered only in the first batch still reaches loans of the second.
    assert features.where("customer_id = 'CUS2' AND is_risk_customer IS NULL").count() == 0
    customers = commits.read(spark, tables.customers_silver)
    assert customers.where("customer_id = 'CUS1'").select("phone_number").first()[0] == "999"
    risk = {r[0]: r[1] for r in commits.read(spark, tables.drivers_silver)
            .select("customer_id", "is_risk_customer").collect()}
    assert risk == {"CUS1": "True", "CUS2": "False", "CUS3": "False"}


def test_rerun_without_new_files_changes_nothing(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    before = [commits.history(spark, getattr(tables, t)) for t in TABLES]
    found = plan.run_batch(spark, tables, two_batches, T2)
    assert found == {plan.CUSTOMERS: False, plan.DRIVERS: False, plan.LOANS: False}
    assert [commits.history(spark, getattr(tables, t)) for t in TABLES] == before
    assert watermark.lookup(spark, tables.ledger, plan.LOANS).astimezone(UTC) == T2


def test_silver_takes_every_pending_batch(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.register_sources(spark, tables)
    plan.load_loans_bronze(spark, tables, two_batches[plan.LOANS], T1)
    plan.load_loans_bronze(spark, tables, two_batches[plan.LOANS], T2)
    plan.run_loans_silver(spark, tables)
    assert commits.read(spark, tables.loans_silver).count() == 5
    plan.run_loans_silver(spark, tables)
    assert commits.read(spark, tables.loans_silver).count() == 5


def test_replay_loses_loans_that_share_a_customer(spark, scratch, two_batches):
    tables = _tables(scratch)
    loan_replay.run_schedule(spark, tables, two_batches, [T1])
    # Both customers have one stored loan. CUS1 now gets two, so nothing can be merged.
    loan_replay.run_schedule(spark, tables, two_batches, [T2])
    full = plan.LoanTables(os.path.join(scratch, "full"))
    plan.run_schedule(spark, full, two_batches, [T1, T2])
    rows = loan_replay.reconcile(commits.read(spark, full.features),
                                 commits.read(spark, tables.features)).collect()
    assert sorted(map(tuple, rows)) == [("CUS1", 3, 1, 200.0, 100.0), ("CUS2", 2, 1, 70.0, 50.0)]


class Stopped(Exception):
    """Stands for the end of the process."""


TABLES = ("customers", "drivers", "loans", "customers_silver", "drivers_silver", "loans_silver",
          "features", "summary")


def _contents(spark, tables):
    return {t: sorted(map(str, commits.read(spark, getattr(tables, t)).collect())) for t in TABLES}


@pytest.fixture(scope="module")
def undisturbed(spark, two_batches, tmp_path_factory):
    tables = _tables(str(tmp_path_factory.mktemp("undisturbed")))
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    return _contents(spark, tables)


@pytest.mark.parametrize("table", ["customers", "loans", "loans_silver", "features", "summary"])
def test_stopped_writes_are_made_good_by_the_next_run(spark, scratch, two_batches, undisturbed,
                                                      monkeypatch, table):
    tables = _tables(scratch)
    write = commits._write
    for time, finished in ((T1, False), (T2, True)):
        def stopping(df, path, kind, marks, fmt, finished=finished):
            write(df, path, kind, marks, fmt)
            if path == getattr(tables, table):
                if not finished:
                    os.remove(os.path.join(commits.newest(spark, path).path, "_SUCCESS"))
                raise Stopped

        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(commits, "_write", stopping)
            plan.run_schedule(spark, tables, two_batches, [time])
    plan.run_schedule(spark, tables, two_batches, [T2])
    assert _contents(spark, tables) == undisturbed


def test_erased_customers_stay_away(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    lost = {r.table_name: r.rows_removed
            for r in erase_customers(spark, tables, [" cus1 "]).collect()}
    assert lost == {"tbl_customer": 1, "tbl_customer_driver": 1, "tbl_loan_transaction": 3,
                    "tbl_customer_silver": 1, "tbl_customer_driver_silver": 1,
                    "tbl_loan_transaction_silver": 3, "tbl_feature_loan_trx": 3}
    after = _contents(spark, tables)
    assert "CUS1" not in str(after) and "CUS2" in str(after)
    plan.run_batch(spark, tables, two_batches, T2)
    assert _contents(spark, tables) == after


def _stored_files(tables):
    return glob.glob(f"{tables.root}/tbl_*/**/*.parquet", recursive=True)


def test_no_stored_file_holds_an_erased_customer(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    holding = lambda: [f for f in _stored_files(tables) if "CUS1" in str(spark.read.parquet(f).collect())]
    assert len(holding()) > 7  # replaced versions among them
    erase_customers(spark, tables, ["CUS1"])
    assert holding() == []


def test_erasure_names_versions_of_earlier_runs(spark, scratch, two_batches, monkeypatch):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1, T2])
    monkeypatch.setattr(commits, "_written", set())
    with pytest.raises(RuntimeError, match="tbl_loan_transaction/more-000001"):
        erase_customers(spark, tables, ["CUS1"])
    assert "CUS1" not in str(_contents(spark, tables))


def test_buckets_do_not_change_results(spark, scratch, two_batches, undisturbed, monkeypatch):
    monkeypatch.setattr(commits, "BUCKET_BYTES", 1000)
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, two_batches, [T1])
    plan.run_schedule(spark, tables, two_batches, [T2])
    assert _contents(spark, tables) == undisturbed


def test_one_changed_customer_leaves_most_buckets_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "BUCKET_BYTES", 4000)
    ids, late = [f"CUS{k}" for k in range(300)], dt.datetime(2024, 3, 10, tzinfo=UTC)
    rows = {T1: ids, T2: ids[:1], late + dt.timedelta(1): ids[5:6]}
    times = dict(zip(rows, (EARLY, MID, late), strict=True))
    deliveries = _deliveries(
        spark, [_customer(c, str(t), f"c{t:%m%d}.csv", times[t]) for t in rows for c in rows[t]],
        [_driver(c, t.month, f"d{t:%m%d}.csv", times[t]) for t in rows for c in rows[t]],
        [_loan(c, 1.0, f"l{t:%m%d}.csv", times[t]) for t in rows for c in rows[t]])
    tables = _tables(scratch)
    merged = (tables.customers, tables.customers_silver, tables.drivers_silver, tables.features)
    plan.run_schedule(spark, tables, deliveries, [T1, T2])  # the second batch deals out the rows
    before = [commits.layout(spark, path).folders for path in merged]
    plan.run_schedule(spark, tables, deliveries, [late + dt.timedelta(1)])
    for path, old in zip(merged, before, strict=True):
        new = commits.layout(spark, path).folders
        assert len(old) >= 4 and sum(old[b] != new[b] for b in old) == 1, path
    parts = commits.newest(spark, tables.summary_parts)
    assert parts.kind == "part" and len(os.listdir(parts.path)) < 4  # a bucket, and marks of success
    rebuilt, stored = (table.select(*[F.col(c).cast("decimal(20, 6)") if kind == "double" else F.col(c)
                                      for c, kind in table.dtypes])
                       for table in (plan.loan_summary(commits.read(spark, tables.features)),
                                     commits.read(spark, tables.summary)))
    assert rebuilt.exceptAll(stored).isEmpty() and stored.exceptAll(rebuilt).isEmpty()
    features = commits.read(spark, tables.features)
    assert features.schema["date"].dataType.typeName() == "date"
    assert features.count() == 302
    assert [row.health_score for row in features.where("customer_id = 'CUS5'").collect()] == [3, 3]


def test_drivers_that_reach_silver_late_still_update_features(spark, scratch):
    deliveries = _deliveries(spark, [_customer("CUS1", "1", "c.csv", EARLY)],
                             [_driver("CUS1", 90, "d1.csv", EARLY), _driver("CUS1", 95, "d2.csv", MID)],
                             [_loan("CUS1", 1.0, "l1.csv", EARLY), _loan("CUS1", 2.0, "l2.csv", MID)])
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, deliveries, [T1])
    plan.run_bronze(spark, tables, deliveries, T2)
    plan.run_loans_silver(spark, tables)
    plan.run_features(spark, tables)
    plan.run_drivers_silver(spark, tables)
    plan.run_features(spark, tables)
    features = commits.read(spark, tables.features)
    assert [(r.health_score, r.date) for r in features.collect()] == [(95, dt.date(2024, 1, 5))] * 2


def test_loans_without_any_driver_delivery_are_summarised(spark, scratch, two_batches):
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, {plan.LOANS: two_batches[plan.LOANS]}, [T1, T2])
    features = commits.read(spark, tables.features)
    assert features.count() == 5 and features.where("health_score IS NOT NULL").isEmpty()
    assert commits.read(spark, tables.summary).agg(F.sum("total_loan_amount")).first()[0] == 270.0


def test_restart_after_append_loads_no_file_twice(spark, scratch, two_batches):
    tables = _tables(scratch)
    delivery = two_batches[plan.LOANS]
    watermark.register(spark, tables.ledger, [plan.LOANS])
    plan.append_batch(plan.loans_batch(delivery.read(spark, None, T1), T1), tables.loans, T1)
    assert plan.load_loans_bronze(spark, tables, delivery, T2)
    loans = commits.read(spark, tables.loans)
    assert loans.count() == 5
    assert loans.where(F.col("process_ts") == F.lit(T1)).count() == 2


def test_file_times_bound_each_batch(spark, scratch):
    folder = os.path.join(scratch, "loans")
    os.makedirs(folder)
    header = "date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate\n"
    times = {"at_mark.csv": T1, "at_batch.csv": T2, "later.csv": T2 + dt.timedelta(seconds=1),
             "header_only.csv": T2}
    for name, when in times.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header)
            if name != "header_only.csv":
                fh.write('05/01/2024,CUS1,12,10.5,"",ONLINE,5.0\n')
        os.utime(os.path.join(folder, name), (when.timestamp(), when.timestamp()))
    tables = _tables(scratch)
    delivery = plan.Delivery(plan.LOANS, LOAN_SCHEMA, folder=folder)
    watermark.register(spark, tables.ledger, [plan.LOANS], T1)
    assert plan.load_loans_bronze(spark, tables, delivery, T2)
    rows = commits.read(spark, tables.loans).collect()
    assert [r["inputFile"] for r in rows] == ["at_batch.csv"]
    assert rows[0]["currencyType"] == "" and rows[0]["date"] == dt.date(2024, 1, 5)


def test_refreshed_features_equal_a_full_rebuild(spark, scratch):
    customers = [_customer("CUS1", "111", "c1.csv", EARLY)]
    drivers = [_driver("CUS1", 99, "d1.csv", EARLY), _driver("CUS2", 120, "d1.csv", EARLY),
               _driver("CUS1", 150, "d2.csv", MID)]             # CUS1's drivers change later
    loans = [_loan("CUS1", 100.0, "l1.csv", EARLY), _loan("CUS2", 50.0, "l1.csv", EARLY),
             _loan(None, 5.0, "l1.csv", EARLY), _loan("CUS2", 20.0, "l2.csv", MID),
             _loan("CUS3", 1.0, "l2.csv", MID), _loan(None, 6.0, "l2.csv", MID)]
    deliveries = _deliveries(spark, customers, drivers, loans)
    tables = _tables(scratch)
    plan.run_schedule(spark, tables, deliveries, [T1, T2])
    stored = commits.read(spark, tables.features)
    rebuilt = plan.loan_features(commits.read(spark, tables.loans_silver),
                                 commits.read(spark, tables.drivers_silver))
    assert stored.count() == 6
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0
    assert stored.where("customer_id = 'CUS1'").first()["health_score"] == 150
