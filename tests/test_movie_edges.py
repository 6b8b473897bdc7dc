"""Movie analyses on hand-built rows: thresholds, ties and the meaning of 'unrated'."""

import datetime as dt

from strata.plans import movies as plan

DAY = dt.date(2024, 1, 1)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp date")


def test_more_than_30_rating_rows_with_a_user(spark):
    rows = [(u, 1, 4.0, DAY) for u in range(30)]                   # 30 rows: out
    rows += [(u, 2, 3.0, DAY) for u in range(31)]                  # 31 rows: in
    rows += [(u, 3, 5.0, DAY) for u in range(30)] + [(None, 3, 5.0, DAY)]  # 30 with a user: out
    ratings = _ratings(spark, rows)
    movies = spark.createDataFrame([(1, "A", "x"), (2, "B", "x"), (3, "C", "x")],
                                   "movie_id long, title string, genres string")
    tags = spark.createDataFrame([], "user_id long, movie_id long, tag string, timestamp date")
    assert [r.movie_id for r in plan.top_rated_movies(ratings, movies).collect()] == [2]
    assert [r.movie_id for r in plan.top_rated_untagged(ratings, tags).collect()] == [2]


def test_top_ten_ties_keep_the_lowest_ids(spark):
    rows = [(u, m, 4.0, DAY) for m in range(11, 0, -1) for u in range(31)]
    tags = spark.createDataFrame([], "user_id long, movie_id long, tag string, timestamp date")
    got = [r.movie_id for r in plan.top_rated_untagged(_ratings(spark, rows), tags).collect()]
    assert got == list(range(1, 11))


def test_unrated_means_nobody_rated_the_movie(spark):
    ratings = _ratings(spark, [(1, 10, None, DAY)])                # a row counts even without a rating
    tags = spark.createDataFrame([(2, 10, "t", DAY), (2, 11, "t", DAY), (3, 11, None, DAY)],
                                 "user_id long, movie_id long, tag string, timestamp date")
    assert [r.user_id for r in plan.users_tagged_unrated(tags, ratings).collect()] == [2, 3]
    movies = spark.createDataFrame([(10, "A", None), (11, "B", "(no genres listed)")],
                                   "movie_id long, title string, genres string")
    assert [r.movie_id for r in plan.movies_tagged_not_rated(movies, ratings, tags).collect()] == [11]
    counts = {r.genres: r["count"] for r in plan.most_tagged_genres(tags, movies).collect()}
    assert counts == {"(no genres listed)": 2}
