"""Movie-rating job: bronze and silver stages and the rating, tag and genre analyses.

Silver frames use snake-case ids (``movie_id``, ``user_id``); the rating and tag
``timestamp`` is a UTC calendar date. Every analysis takes silver frames and returns
a DataFrame without running an action.

Plan shape: ratings and tags are the large, skewed inputs (one film can draw a tenth
of all ratings). Each analysis aggregates them by movie first, with map-side partial
aggregation, and only then joins the much smaller per-movie result to the catalogue
or to an exploded genre list; a hot movie therefore never reaches a join as a hot
key. Anti and semi joins probe against distinct movie ids, not raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import genre_tokens, normalized_tag
from strata.functions.time import epoch_to_date
from strata.operators import sinks
from strata.operators.concurrency import run_concurrently
from strata.operators.cooccurrence import pair_statistics
from strata.sources.files import read_csv, with_lineage
from strata.sources.schemas import MOVIE_SCHEMA, RATING_SCHEMA, TAG_SCHEMA

# "Rated by more than 30" counts rating rows with a user id, not distinct users.
MIN_RATING_ROWS = 30
TOP_K = 10

# --------------------------------------------------------------------------- bronze


def load_bronze(spark: SparkSession, path: str, schema, load_time: dt.datetime) -> DataFrame:
    """Read every headed CSV file of one entity with a fixed schema and stamp lineage."""
    return with_lineage(read_csv(spark, path, schema), "input_file", "ingested_date", load_time)


def movies_bronze(spark: SparkSession, path: str, load_time: dt.datetime) -> DataFrame:
    return load_bronze(spark, path, MOVIE_SCHEMA, load_time)


def ratings_bronze(spark: SparkSession, path: str, load_time: dt.datetime) -> DataFrame:
    return load_bronze(spark, path, RATING_SCHEMA, load_time)


def tags_bronze(spark: SparkSession, path: str, load_time: dt.datetime) -> DataFrame:
    return load_bronze(spark, path, TAG_SCHEMA, load_time)


# --------------------------------------------------------------------------- silver


def movies_silver(movies: DataFrame) -> DataFrame:
    """Rename ``movieId``; every other column passes unchanged."""
    return movies.withColumnsRenamed({"movieId": "movie_id"})


def ratings_silver(ratings: DataFrame) -> DataFrame:
    """Rename both ids and turn epoch seconds into a calendar date."""
    return (ratings.withColumnsRenamed({"userId": "user_id", "movieId": "movie_id"})
            .withColumn("timestamp", epoch_to_date("timestamp")))


def tags_silver(tags: DataFrame) -> DataFrame:
    """Rename both ids and turn epoch seconds into a calendar date."""
    return (tags.withColumnsRenamed({"userId": "user_id", "movieId": "movie_id"})
            .withColumn("timestamp", epoch_to_date("timestamp")))


# --------------------------------------------------------------------------- helpers


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, genre token); a NULL genre string gives no row."""
    return movies.select("movie_id", F.explode(genre_tokens("genres")).alias("genres"))


def _rounded_mean(c: str):
    # Spark rounds HALF_UP on the decimal form of the double mean.
    return F.round(F.avg(c), 2)


def _rated_movie_ids(ratings: DataFrame) -> DataFrame:
    return ratings.select("movie_id").distinct()


def _tagged_movie_ids(tags: DataFrame) -> DataFrame:
    return tags.select("movie_id").distinct()


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows with a user id and the rounded mean of non-NULL ratings."""
    return ratings.groupBy("movie_id").agg(
        _rounded_mean("rating").alias("avg_rating"),
        F.count("user_id").alias("no_of_ratings"),
    )


# --------------------------------------------------------------------------- analyses


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Non-NULL ratings per calendar year; a year with only NULL ratings shows 0."""
    return (ratings.groupBy(F.year("timestamp").alias("year"))
            .agg(F.count("rating").alias("no_of_ratings")))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rating rows per (year, rating level); NULL rating is its own level."""
    return ratings.groupBy(F.year("timestamp").alias("year"), "rating").count()


def movies_tagged_not_rated(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalogue movies with a tag row and no rating row at all, by id."""
    return (movies.select("movie_id", "title")
            .join(_tagged_movie_ids(tags), "movie_id", "left_semi")
            .join(_rated_movie_ids(ratings), "movie_id", "left_anti")
            .orderBy("movie_id"))


def top_rated_untagged(ratings: DataFrame, tags: DataFrame, k: int = TOP_K,
                       min_rows: int = MIN_RATING_ROWS) -> DataFrame:
    """Top ``k`` never-tagged movies with more than ``min_rows`` rating rows.

    Ranked by rounded mean (NULL last), then row count, then id. The per-movie
    aggregate runs before the anti join, which then drops whole movies.
    """
    stats = rating_stats(ratings).where(F.col("no_of_ratings") > min_rows)
    return (stats.join(_tagged_movie_ids(tags), "movie_id", "left_anti")
            .orderBy(F.desc_nulls_last("avg_rating"), F.desc("no_of_ratings"), F.asc("movie_id"))
            .limit(k)
            .select("movie_id", "avg_rating", "no_of_ratings"))


def _tags_per_pair(tags: DataFrame) -> DataFrame:
    return tags.groupBy("movie_id", "user_id").agg(F.count("tag").alias("cnt_tags"))


def avg_tags_per_movie(tags: DataFrame) -> DataFrame:
    """Per movie, the mean number of non-NULL tags each tagging user gave it."""
    return (_tags_per_pair(tags).groupBy("movie_id")
            .agg(_rounded_mean("cnt_tags").alias("avg_tags_per_movie"))
            .orderBy("movie_id"))


def avg_tags_per_user(tags: DataFrame) -> DataFrame:
    """Per user, the mean number of non-NULL tags given to each movie they tagged."""
    return (_tags_per_pair(tags).groupBy("user_id")
            .agg(_rounded_mean("cnt_tags").alias("avg_tags_per_user"))
            .orderBy("user_id"))


def users_tagged_unrated(tags: DataFrame, ratings: DataFrame,
                         keys: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """Distinct users who tagged a movie that nobody rated (join ``keys`` selectable)."""
    rated = ratings.select(*keys).distinct()
    return (tags.select("user_id", *keys).join(rated, list(keys), "left_anti")
            .select("user_id").distinct().orderBy("user_id"))


def genre_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows per (genre, rating level), largest first."""
    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genres", "rating").agg(F.sum("n").alias("count"))
            .orderBy(F.desc("count")))


def _tag_counts_by_genre(tags: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = tags.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genres", "tag").agg(F.sum("n").alias("count")))


def genre_tag_counts(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag rows per (genre, exact tag text), largest first; NULL tag is a value."""
    return _tag_counts_by_genre(tags, movies).orderBy(F.desc("count"))


def most_tagged_genres(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag rows per genre, NULL tags included, largest first."""
    per_movie = tags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genres").agg(F.sum("n").alias("count"))
            .orderBy(F.desc("count")))


def popular_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows per catalogue movie and rating level, most counted first."""
    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("count"))
    return (per_movie.join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "rating", "count")
            .orderBy(F.desc("count")))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, limit: int | None = None,
                     min_rows: int = MIN_RATING_ROWS) -> DataFrame:
    """Catalogue movies with more than ``min_rows`` rating rows, by rounded mean.

    One aggregate gives both the row count and the mean, so ratings are scanned
    once; ties on the mean are broken by id. ``limit`` keeps only the first rows.
    """
    stats = rating_stats(ratings).where(F.col("no_of_ratings") > min_rows)
    out = (stats.join(movies.select("movie_id", "title"), "movie_id")
           .select("movie_id", "title", "avg_rating")
           .orderBy(F.desc_nulls_last("avg_rating"), F.asc("movie_id")))
    return out.limit(limit) if limit else out


def genre_predominant_tag(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the most frequent non-NULL tag; ties go to the smallest tag.

    One aggregate picks the winner: the least (-count, tag) pair is the largest count
    with the smallest tag, so no task has to sort all tags of a genre.
    """
    counts = _tag_counts_by_genre(tags.where(F.col("tag").isNotNull()), movies)
    best = counts.groupBy("genres").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("tag"))).alias("best"))
    return best.select("genres", F.col("best.tag").alias("tag"),
                       (-F.col("best.neg")).alias("count"))


def genre_predominant_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the rating level given most often (ties to the higher level) and its share."""
    per_movie = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n")))
    counts = (per_movie.join(movie_genres(movies), "movie_id")
              .groupBy("genres", "rating").agg(F.sum("n").alias("count")))
    best = counts.groupBy("genres").agg(
        F.max(F.struct("count", "rating")).alias("best"),
        F.sum("count").alias("total"),
    )
    return best.select(
        "genres",
        F.col("best.rating").alias("rating"),
        F.col("best.count").alias("count"),
        (F.col("best.count") / F.col("total")).alias("share"),
    )


def genre_year_rating_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per (genre, year) and its change from the genre's previous rated year."""
    per_movie = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id", F.year("timestamp").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    per_genre = (per_movie.join(movie_genres(movies), "movie_id")
                 .groupBy("genres", "year")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
                 .withColumn("avg_rating", F.col("s") / F.col("n")))
    # One row per (genre, year): a genre's window holds at most one row per year.
    w = Window.partitionBy("genres").orderBy("year")
    return per_genre.select(
        "genres", "year", "n", "avg_rating",
        (F.col("avg_rating") - F.lag("avg_rating").over(w)).alias("change"),
    )


def rating_monthly_drift(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar month: rating count, mean rating and the change of the mean
    from the movie's previous rated month (NULL for its first month).

    The window holds one row per (movie, month), so a movie's window is bounded by the
    calendar however many ratings it draws.
    """
    monthly = (ratings.where(F.col("rating").isNotNull())
               .groupBy("movie_id", F.trunc("timestamp", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))
    w = Window.partitionBy("movie_id").orderBy("month")
    return monthly.withColumn("change", F.col("mean_rating") - F.lag("mean_rating").over(w))


def latest_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie, with the number of distinct versions.

    Input uses delivery column names (``userId``, ``movieId``, epoch ``timestamp``).
    Exact duplicates collapse first; the latest version is the greatest timestamp
    (then rating, so the choice is deterministic).
    """
    versions = (ratings.where(F.col("userId").isNotNull())
                .select("userId", "movieId", "rating", "timestamp").distinct())
    return (versions.groupBy("userId", "movieId")
            .agg(F.max(F.struct("timestamp", "rating")).alias("latest"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("userId", "movieId", F.col("latest.rating").alias("rating"),
                    F.col("latest.timestamp").alias("timestamp"), "n_versions"))


def normalized_tag_counts(tags: DataFrame) -> DataFrame:
    """Uses, distinct users and distinct movies per case- and space-folded tag."""
    return (tags.select(normalized_tag("tag").alias("tag"), "user_id", "movie_id")
            .where(F.col("tag").isNotNull())
            .groupBy("tag")
            .agg(F.count(F.lit(1)).alias("uses"),
                 F.countDistinct("user_id").alias("users"),
                 F.countDistinct("movie_id").alias("movies")))


def movie_tag_relevance(tags: DataFrame) -> DataFrame:
    """How characteristic each normalized tag is for each movie that carries it.

    The users who gave the movie the tag count more the fewer movies have that tag:
    ``relevance = users * ln(tagged movies / movies with this tag)``.
    """
    users = (tags.select("movie_id", normalized_tag("tag").alias("tag"), "user_id")
             .where(F.col("tag").isNotNull())
             .groupBy("movie_id", "tag").agg(F.countDistinct("user_id").alias("users")))
    tagged_movies = users.agg(F.countDistinct("movie_id")).scalar()
    spread = users.groupBy("tag").agg(F.count(F.lit(1)).alias("movies"))
    return users.join(spread, "tag").select(
        F.col("movie_id").alias("movieId"), "tag", "users",
        (F.col("users") * F.ln(tagged_movies / F.col("movies"))).alias("relevance"))


def movie_rating_median(ratings: DataFrame) -> DataFrame:
    """Exact median, count and mean of non-NULL ratings per movie.

    ``percentile`` keeps a value-to-frequency map per group and combines it map-side;
    ratings have ten levels, so the state stays tiny even for the hottest movie.
    """
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy(F.col("movie_id").alias("movieId"))
            .agg(F.count("rating").alias("n"),
                 F.percentile("rating", 0.5).alias("median"),
                 F.avg("rating").alias("mean")))


def user_activity_summary(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user: rating and tagging counts, distinct rated movies, mean rating, date span."""
    r = (ratings.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n_ratings"),
              F.countDistinct("movie_id").alias("n_rated_movies"),
              F.avg("rating").alias("mean_rating"),
              F.min("timestamp").alias("r_first"), F.max("timestamp").alias("r_last")))
    t = (tags.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count("tag").alias("n_tags"),
              F.min("timestamp").alias("t_first"), F.max("timestamp").alias("t_last")))
    return (r.join(t, "user_id", "full_outer")
            .select(F.col("user_id").alias("userId"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    F.coalesce("n_rated_movies", F.lit(0)).alias("n_rated_movies"),
                    "mean_rating",
                    F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
                    F.least("r_first", "t_first").alias("first_day"),
                    F.greatest("r_last", "t_last").alias("last_day")))


#: A sketch has at most 2^14 registers (1 % typical error) and far fewer for small groups.
SKETCH_BITS = 14


def distinct_raters_approx(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per movie; 0 where no rater is known."""
    return (ratings.groupBy(F.col("movie_id").alias("movieId"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))),
                            F.lit(0)).cast("double").alias("est_users")))


def top_tags_approx(tags: DataFrame, support: float = 0.01) -> DataFrame:
    """Normalized tags holding at least ``support`` of all (normalized) tag uses.

    The per-tag count is an aggregate with map-side combining, which shrinks the
    data to one partial count per tag and task before the shuffle, so the counts
    are exact and the threshold test needs no sketch.
    """
    norm = tags.select(normalized_tag("tag").alias("tag")).where(F.col("tag").isNotNull())
    counts = norm.groupBy("tag").agg(F.count(F.lit(1)).alias("est_uses"))
    # The total is a scalar subquery: Spark runs it once and inlines the value.
    total = counts.agg(F.sum("est_uses")).scalar()
    return counts.where(F.col("est_uses") >= F.lit(support) * total)


# --------------------------------------------------------------------------- stages


def write_silver(spark: SparkSession, bronze_path: str, silver_path: str, kind: str,
                 fmt: str = "parquet") -> None:
    """Rewrite one silver table from its bronze table."""
    transform = {"movies": movies_silver, "ratings": ratings_silver, "tags": tags_silver}[kind]
    sinks.overwrite(transform(sinks.read_table(spark, bronze_path, fmt)), silver_path, fmt)


# --------------------------------------------------------------------------- full run

ANALYSES = (
    "ratings_per_year", "rating_distribution", "movies_tagged_not_rated", "top_rated_untagged",
    "avg_tags_per_movie", "avg_tags_per_user", "users_tagged_unrated", "genre_rating_counts",
    "genre_tag_counts", "most_tagged_genres", "popular_movies", "top_rated_movies",
)


def analyses(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> dict[str, DataFrame]:
    """The twelve movie analyses over silver frames, by name."""
    return {
        "ratings_per_year": ratings_per_year(ratings),
        "rating_distribution": rating_distribution(ratings),
        "movies_tagged_not_rated": movies_tagged_not_rated(movies, ratings, tags),
        "top_rated_untagged": top_rated_untagged(ratings, tags),
        "avg_tags_per_movie": avg_tags_per_movie(tags),
        "avg_tags_per_user": avg_tags_per_user(tags),
        "users_tagged_unrated": users_tagged_unrated(tags, ratings),
        "genre_rating_counts": genre_rating_counts(ratings, movies),
        "genre_tag_counts": genre_tag_counts(tags, movies),
        "most_tagged_genres": most_tagged_genres(tags, movies),
        "popular_movies": popular_movies(ratings, movies),
        "top_rated_movies": top_rated_movies(ratings, movies),
    }


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_movie_job(spark: SparkSession, movies_path: str, ratings_path: str, tags_path: str,
                  root: str, load_time: dt.datetime, fmt: str = "parquet") -> dict[str, str]:
    """Reload the three CSV deliveries into bronze, rewrite silver, store every analysis.

    Tables are written below ``root`` (``movies_bz``, ``movies_sv``, ..., and one table
    per analysis); a second run with the same input rewrites the same tables. Returns
    the path of every written table by name.
    """
    paths: dict[str, str] = {}
    loaders = {"movies": (movies_path, movies_bronze), "ratings": (ratings_path, ratings_bronze),
               "tags": (tags_path, tags_bronze)}

    def load(kind: str) -> None:
        path, loader = loaders[kind]
        bz, sv = table_path(root, f"{kind}_bz"), table_path(root, f"{kind}_sv")
        sinks.overwrite(loader(spark, path, load_time), bz, fmt)
        write_silver(spark, bz, sv, kind, fmt)

    run_concurrently({kind: (lambda k=kind: load(k)) for kind in loaders})
    for kind in loaders:
        paths[f"{kind}_bz"] = table_path(root, f"{kind}_bz")
        paths[f"{kind}_sv"] = table_path(root, f"{kind}_sv")
    silver = {k: sinks.read_table(spark, paths[f"{k}_sv"], fmt) for k in loaders}
    results = analyses(silver["movies"], silver["ratings"], silver["tags"])
    for name in results:
        paths[name] = table_path(root, name)
    run_concurrently({name: (lambda n=name: sinks.overwrite(results[n], paths[n], fmt))
                      for name in results}, max_workers=4)
    return paths


def user_retention_cohorts(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Users who began rating or tagging in one month, and how many are active later on.

    A row per cohort month and number of months after it with an active user. Activity is
    first reduced to distinct (user, month) rows, which a very active user can't inflate.
    """
    active = (ratings.select("user_id", "timestamp").union(tags.select("user_id", "timestamp"))
              .where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("user_id", F.trunc("timestamp", "month").alias("month")).distinct())
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "user_id")
              .groupBy("cohort_month", after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


# --------------------------------------------------------------------------- similarity

MIN_COMMON_RATERS = 20


def item_similarity(ratings: DataFrame, min_common: int = MIN_COMMON_RATERS) -> DataFrame:
    """Cosine similarity of movies over their common raters, for pairs with at least
    ``min_common`` common users.

    A user's score for a movie is the mean of their ratings of it; the norms use the
    common raters only. Pair sums come from pairs of movie blocks (see
    ``strata.operators.cooccurrence``), never from joining a user's ratings to
    themselves.
    """
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    # Sketch-based sizes (one scan, no shuffle) only choose the block layout.
    sizes = rated.agg(F.count(F.lit(1)), F.approx_count_distinct("movie_id"),
                      F.approx_count_distinct("user_id")).first()
    scores = rated.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("score"))
    stats = pair_statistics(scores, "user_id", "movie_id", "score", min_common=min_common,
                            sizes=tuple(sizes))
    return (stats.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"),
                    F.col("common").alias("common_users"),
                    F.least(F.lit(1.0), F.col("dot") / (F.sqrt("sq_a") * F.sqrt("sq_b")))
                    .alias("similarity")))
