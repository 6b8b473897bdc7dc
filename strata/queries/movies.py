"""Movie analyses over the landing ``movies``, ``ratings`` and ``tags`` tables.

Each function applies the silver transforms to the landing rows (the same code the
stored silver stage runs) and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import sinks
from strata.plans import movies as plan
from strata.plans import quality
from strata.session import configure, scratch_path
from strata.sources.tables import landing_table


def silver_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.movies_silver(landing_table(spark, base_dir, "movies"))


def silver_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.ratings_silver(landing_table(spark, base_dir, "ratings"))


def silver_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.tags_silver(landing_table(spark, base_dir, "tags"))


def ratings_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.ratings_per_year(silver_ratings(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.rating_distribution(silver_ratings(spark, base_dir))


def movies_tagged_not_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.movies_tagged_not_rated(silver_movies(spark, base_dir),
                                        silver_ratings(spark, base_dir),
                                        silver_tags(spark, base_dir))


def top_rated_untagged(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.top_rated_untagged(silver_ratings(spark, base_dir), silver_tags(spark, base_dir))


def avg_tags_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.avg_tags_per_movie(silver_tags(spark, base_dir))


def avg_tags_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.avg_tags_per_user(silver_tags(spark, base_dir))


def users_tagged_unrated(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.users_tagged_unrated(silver_tags(spark, base_dir), silver_ratings(spark, base_dir))


def genre_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.genre_rating_counts(silver_ratings(spark, base_dir), silver_movies(spark, base_dir))


def genre_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.genre_tag_counts(silver_tags(spark, base_dir), silver_movies(spark, base_dir))


def most_tagged_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.most_tagged_genres(silver_tags(spark, base_dir), silver_movies(spark, base_dir))


def popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.popular_movies(silver_ratings(spark, base_dir), silver_movies(spark, base_dir))


def top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.top_rated_movies(silver_ratings(spark, base_dir), silver_movies(spark, base_dir))


def genre_predominant_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.genre_predominant_tag(silver_tags(spark, base_dir), silver_movies(spark, base_dir))


def genre_predominant_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.genre_predominant_rating(silver_ratings(spark, base_dir),
                                         silver_movies(spark, base_dir))


def genre_year_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.genre_year_rating_trend(silver_ratings(spark, base_dir),
                                        silver_movies(spark, base_dir))


def latest_rating_per_user_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated rating table and return it."""
    configure(spark)
    out = scratch_path(spark, "latest-ratings")
    sinks.overwrite(plan.latest_rating_per_user_movie(landing_table(spark, base_dir, "ratings")), out)
    return sinks.read_table(spark, out)


def normalized_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.normalized_tag_counts(silver_tags(spark, base_dir))


def movie_tag_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.movie_tag_relevance(silver_tags(spark, base_dir))


def movie_rating_median(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.movie_rating_median(silver_ratings(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.user_activity_summary(silver_ratings(spark, base_dir), silver_tags(spark, base_dir))


def user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.user_retention_cohorts(silver_ratings(spark, base_dir),
                                       silver_tags(spark, base_dir))


def distinct_raters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.distinct_raters_approx(silver_ratings(spark, base_dir))


def top_tags_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.top_tags_approx(silver_tags(spark, base_dir))


def item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.item_similarity(silver_ratings(spark, base_dir))


def rating_monthly_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.rating_monthly_drift(silver_ratings(spark, base_dir))


def movie_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return quality.quality_scores(landing_table(spark, base_dir, "ratings"))
