import pytest

from strata.queries import streams
from strata.queries.reference_sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["ratings_stream_movie_stats", "ad_events_stream_hourly_counts",
                                  "ad_events_stream_dedup"])
def test_stream_query_matches_reference_sql(spark, small_dir, name):
    assert_same_rows(getattr(streams, name)(spark, small_dir), small_dir, reference_sql(name))


@pytest.mark.parametrize("name,table", [
    ("ad_events_stream_dedup", "ad_events"), ("ad_events_stream_hourly_counts", "ad_events"),
    ("ratings_stream_movie_stats", "ratings"), ("loan_stacking_alerts", "loan_txns"),
])
def test_stream_query_reads_a_table_stored_as_a_folder(spark, small_dir, scratch, name, table):
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = getattr(streams, name)(spark, scratch)
    assert_same_rows(got, small_dir, reference_sql(name))


def _split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` Parquet files in ``folder``; returns the file-group folders."""
    from pyspark.sql import functions as F

    parts = []
    for i in range(n):
        part = f"{folder}/part{i}"
        df.where(F.abs(F.hash(*df.columns)) % n == i).coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def test_rating_stats_survive_restart(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from strata.operators import sinks
    from strata.streaming import jobs

    ratings = spark.read.parquet(f"{small_dir}/ratings.parquet")
    staged = _split_into_files(spark, ratings, f"{scratch}/staged", 3)
    inbox, ckpt, out = f"{scratch}/inbox", f"{scratch}/ckpt", f"{scratch}/out"
    import shutil

    for i, part in enumerate(staged):
        shutil.copytree(part, f"{inbox}/p{i}")
        jobs.start_movie_rating_stats(spark, f"{inbox}/*", ckpt, out)
    # A rerun with nothing new changes nothing.
    jobs.start_movie_rating_stats(spark, f"{inbox}/*", ckpt, out)
    got = sinks.read_table(spark, out)
    want = jobs.movie_rating_stats(ratings)
    diff = got.exceptAll(want).count() + want.exceptAll(got).count()
    assert diff == 0
    assert got.agg(F.sum("rows")).first()[0] == ratings.count()


def test_event_dedup_never_emits_twice(spark, small_dir, scratch):
    import shutil

    from strata.operators import sinks
    from strata.streaming import jobs

    events = spark.read.parquet(f"{small_dir}/ad_events.parquet")
    # The second delivery resends every event of the first.
    staged = []
    for i in range(2):
        events.coalesce(1).write.parquet(f"{scratch}/staged/part{i}")
        staged.append(f"{scratch}/staged/part{i}")
    inbox, ckpt, out = f"{scratch}/inbox", f"{scratch}/ckpt", f"{scratch}/out"
    for i, part in enumerate(staged):
        shutil.copytree(part, f"{inbox}/p{i}")
        jobs.start_event_dedup(spark, f"{inbox}/*", ckpt, out)
    got = sinks.read_table(spark, out)
    assert got.count() == events.distinct().count()
    assert got.distinct().count() == got.count()
