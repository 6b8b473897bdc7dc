import pytest

from strata.queries import movies
from strata.queries.reference_sql import reference_sql
from tests.compare import assert_same_rows

MOVIE_QUERIES = [
    "ratings_per_year", "rating_distribution", "movies_tagged_not_rated", "top_rated_untagged",
    "avg_tags_per_movie", "avg_tags_per_user", "users_tagged_unrated", "genre_rating_counts",
    "genre_tag_counts", "most_tagged_genres", "popular_movies", "top_rated_movies",
    "genre_predominant_tag", "genre_predominant_rating", "genre_year_rating_trend",
    "latest_rating_per_user_movie", "normalized_tag_counts", "movie_rating_median",
    "user_activity_summary", "top_tags_approx", "item_similarity",
    "rating_monthly_drift", "user_retention_cohorts", "movie_tag_relevance",
]


@pytest.mark.parametrize("name", ["top_rated_movies", "genre_predominant_tag", "user_activity_summary",
                                  "latest_rating_per_user_movie", "normalized_tag_counts",
                                  "user_retention_cohorts", "movie_tag_relevance"])
def test_movie_query_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(movies, name)(spark, odd)
    assert_same_rows(df, odd, reference_sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_scores_solve_the_equations(spark, data_root, folder):
    """Against the exact solution of the whole system of equations."""
    import numpy as np

    got = {r.movieId: r for r in movies.movie_quality_scores(spark, f"{data_root}/{folder}").collect()}
    ratings = spark.read.parquet(f"{data_root}/{folder}/ratings.parquet").toPandas()
    pairs = ratings.dropna(subset=["userId", "rating"]).groupby(["userId", "movieId"]).rating.mean().reset_index()
    users, movie_ids = np.unique(pairs.userId), np.unique(pairs.movieId)
    design = np.zeros((len(pairs), len(users) + len(movie_ids)))
    design[np.arange(len(pairs)), np.searchsorted(users, pairs.userId)] = 1
    design[np.arange(len(pairs)), len(users) + np.searchsorted(movie_ids, pairs.movieId)] = 1
    mean = pairs.rating.mean()
    exact = np.linalg.solve(design.T @ design + 25 * np.eye(design.shape[1]),
                            design.T @ (pairs.rating - mean).to_numpy())[len(users):] + mean
    assert sorted(got) == list(movie_ids)
    assert [got[m].score for m in movie_ids] == pytest.approx(list(exact), rel=1e-4)
    assert sum(r.raters for r in got.values()) == len(pairs)
