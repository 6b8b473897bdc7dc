"""Delivery CSV parsing on a hand-written file (values made up for the test)."""

import os

from strata.sources.files import read_csv
from strata.sources.schemas import RISK_DRIVER_SCHEMA


def test_typed_csv_binds_by_position_and_nulls_bad_values(spark, scratch):
    folder = os.path.join(scratch, "drivers")
    os.makedirs(folder)
    with open(os.path.join(folder, "d.csv"), "w") as fh:
        fh.write("a,b,c,d,e,f\n")                                      # wrong header names
        fh.write('01/02/2024, CUS1 ,1.5,80,NaN,"SALARIED, senior"\n')  # 1.5 in an int column
        fh.write("02/02/2024,CUS2\n")                                  # short row
        fh.write('03/02/2024,CUS3,100,90,1.0,OTHERS,extra\n')         # long row
        fh.write('04/02/2024,"",,,,""\n')                              # empty text vs NULL
    rows = read_csv(spark, folder, RISK_DRIVER_SCHEMA).collect()
    assert [r.customerId for r in rows] == [" CUS1 ", "CUS2", "CUS3", ""]
    assert rows[0].monthly_salary is None and rows[0].health_score == 80
    assert rows[0].current_debt != rows[0].current_debt                   # NaN stays NaN
    assert rows[0].category == "SALARIED, senior"
    assert rows[1].monthly_salary is None and rows[1].category is None
    assert rows[2].category == "OTHERS" and rows[2].monthly_salary == 100
    assert rows[3].category == "" and rows[3].health_score is None
