import pytest

from strata.queries.catalog import catalog_full_load
from strata.queries.reference_sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_tables_are_stored_by_name(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(catalog_full_load(spark, base), base, reference_sql("catalog_full_load"))
