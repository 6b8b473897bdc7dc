import pytest

from strata.queries import loans
from strata.queries.reference_sql import reference_sql
from tests.compare import assert_same_rows

AUDITS = [
    "customer_key_lookup", "driver_missing_values_audit", "customer_duplicate_keys_audit",
    "loans_without_customer", "loan_rows_quarantine", "loan_monthly_portfolio",
    "loan_repayment_calendar", "loan_risk_migration",
]
SCHEDULED = [
    "loan_customers_silver", "loan_drivers_silver", "loan_transactions_silver", "loan_features",
    "loan_summary", "loan_summary_additive_merge", "load_counts_audit", "customer_loan_profile",
]


@pytest.mark.parametrize("name", AUDITS)
def test_loan_audit_matches_reference_sql(spark, sf_dir, name):
    assert_same_rows(getattr(loans, name)(spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", AUDITS)
def test_loan_audit_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(loans, name)(spark, odd), odd, reference_sql(name))
