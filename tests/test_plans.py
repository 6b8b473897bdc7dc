"""Physical-plan checks: no row-at-a-time Python, no cartesian products, one scan of the
large input where one aggregate suffices, and pruned columns."""

import re

import pytest

from strata.queries import campaigns, loans, movies

FORBIDDEN = re.compile(r"BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin")

PLAIN = [
    (movies, "top_rated_movies"), (movies, "top_rated_untagged"), (movies, "genre_rating_counts"),
    (movies, "genre_predominant_tag"), (movies, "movie_rating_median"),
    (movies, "user_activity_summary"), (movies, "rating_monthly_drift"),
    (campaigns, "events_by_store"), (campaigns, "events_by_gender"), (campaigns, "user_sessions"),
    (campaigns, "top_stores_per_campaign"), (campaigns, "campaign_last_touch_attribution"),
    (loans, "loans_without_customer"), (loans, "loan_monthly_portfolio"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("module,name", PLAIN)
def test_plan_has_no_slow_operators(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


@pytest.mark.parametrize("name", ["top_rated_movies", "top_rated_untagged"])
def test_ratings_are_scanned_once(spark, small_dir, name):
    text = _formatted(spark, getattr(movies, name)(spark, small_dir))
    scans = re.findall(r"Location: \S+ \[([^\]]*)\]", text)
    assert sum(path.endswith("ratings.parquet") for path in scans) == 1, scans


def test_scans_read_only_needed_columns(spark, small_dir):
    text = _formatted(spark, movies.ratings_per_year(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["rating:double,timestamp:bigint"]


def test_batch_filters_reach_the_scan(spark, small_dir):
    import datetime as dt

    from strata.plans import loans as plan

    deliveries = loans.deliveries(spark, small_dir)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    text = _formatted(spark, deliveries[plan.LOANS].read(spark, t0, t1))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and "file_time" in pushed[0]
