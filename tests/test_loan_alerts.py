import datetime as dt

import pytest

from strata.queries import streams
from strata.queries.reference_sql import reference_sql
from strata.streaming.loan_alerts import DELIVERED_LOANS, read_alerts, start_loan_stacking_alerts
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_reference_sql(spark, data_root, folder):
    base_dir = f"{data_root}/{folder}"
    assert_same_rows(streams.loan_stacking_alerts(spark, base_dir), base_dir,
                     reference_sql("loan_stacking_alerts"))


def test_late_and_resent_loans_correct_the_alerts(spark, scratch):
    def deliver(*loans):  # made-up loans: customer, day of June 2024, channel
        rows = [(f"{day:02d}/06/2024", who, 12, 100.0, "EUR", channel, 5.0, "f.csv",
                 dt.datetime(2024, 7, 1)) for who, day, channel in loans]
        spark.createDataFrame(rows, DELIVERED_LOANS).coalesce(1).write.mode("append").parquet(
            f"{scratch}/inbox")
        start_loan_stacking_alerts(spark, f"{scratch}/inbox", f"{scratch}/checkpoint", f"{scratch}/out", 4)
        return sorted((r.customer_id, r.loan_date.day, r.loans, r.channels)
                      for r in read_alerts(spark, f"{scratch}/out").collect())

    assert deliver(("A", 1, "WEB"), ("A", 7, "WEB"), ("B", 1, None), (" ", 1, "WEB")) == []
    assert deliver((" a", 3, "SHOP"), ("A", 7, "WEB"), ("B", 8, None)) == [("A", 7, 3, 2)]
    assert deliver(("B", 2, None), ("A", 8, "web")) == [("A", 7, 3, 2), ("A", 8, 3, 3), ]
    assert deliver(("B", 7, None)) == [("A", 7, 3, 2), ("A", 8, 3, 3), ("B", 7, 3, 0), ("B", 8, 3, 0)]
