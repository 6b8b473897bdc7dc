"""Column profiles, interest rules and group exposure, against SQL and rows made up by hand."""

import datetime as dt

import pytest

from strata.operators.profile import profile_columns
from strata.plans.exposure import group_exposure
from strata.plans.interests import association_rules
from strata.queries import campaigns, catalog, customers
from strata.queries.reference_sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", [catalog.landing_data_profile, campaigns.interest_association_rules,
                                   customers.customer_group_exposure])
def test_report_matches_reference_sql(spark, data_root, folder, query):
    base_dir = f"{data_root}/{folder}"
    assert assert_same_rows(query(spark, base_dir), base_dir, reference_sql(query.__name__)) > 0


def test_profile_of_odd_values(spark):
    nan = float("nan")
    rows = spark.createDataFrame(
        [("a", 0.0, ["x", None]), ("A", -0.0, ["x", None]), (" 　", nan, ["x"]), (None, nan, []),
         ("", None, None)], "text string, number double, list array<string>")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile_columns({"t": rows, "none": rows.limit(0)}).collect()}
    assert got == {("t", "text"): (5, 1, 2, 4, 1), ("t", "number"): (5, 1, 0, 2, 2),
                   ("t", "list"): (5, 1, 0, 3, 2), ("none", "text"): (0,) * 5,
                   ("none", "number"): (0,) * 5, ("none", "list"): (0,) * 5}


def test_interest_rules_of_a_few_users(spark):
    rows = spark.createDataFrame(
        [("1", ["Tea", "tea ", "Art"]), (" 1", ["go"]), ("2", ["art", None, ""]), ("3", ["art", "tea"]),
         ("n/a", ["tea", "go"]), ("4", None)], "user_id string, category array<string>")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in association_rules(rows).collect()}
    assert len(got) == 6 + 3
    assert got["art", None, "tea"] == pytest.approx((2, 2 / 3, 1.0))
    assert got["art", "tea", "go"] == pytest.approx((1, 1 / 2, 3 / 2))
    assert association_rules(rows.limit(0)).count() == 0


def test_exposure_joins_customers_who_share_a_phone(spark):
    people = spark.createDataFrame([("c1", "555 1234", None), (" C2", "555-1234", None), ("C3", None, None)],
                                   "customerId string, phone string, email string")
    loans = spark.createDataFrame(
        [("15/11/2024", "C1", 4, 400.0, "EUR", 0.0),   # one of four instalments paid
         ("01/12/2024", "c2 ", 2, 100.0, "EUR", 0.0),  # none paid
         ("01/12/2024", "C9", 1, 600.0, "EUR", 12.0),  # no such customer
         ("01/12/2024", None, 1, 5.0, None, 0.0),
         ("01/10/2024", "C3", 2, 70.0, "EUR", 0.0),    # repaid
         ("01/01/2025", "C3", 2, 70.0, "EUR", 0.0),    # later
         ("01/12/2024", "C3", 2, float("nan"), "EUR", 0.0)],
        "date string, customerId string, paymentPeriod int, loanAmount double, currencyType string, "
        "interest_rate double")
    got = {r.group_id: tuple(r)[1:] for r in group_exposure(loans, people, dt.date(2024, 12, 1)).collect()}
    assert got == {"C1": ("EUR", 2, 2, 400.0, 0.4), "C9": ("EUR", 1, 1, 600.0, 0.6),
                   None: (None, 0, 1, 5.0, 1.0)}
