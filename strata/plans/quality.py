"""Movie scores corrected for how strict or lenient the raters are."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sinks import cut_lineage

SHRINKAGE = 25.0  # weight of the squared offsets
TOLERANCE = 4e-4  # how far a score may be from the exact solution
MAX_ROUNDS = 500


def quality_scores(ratings: DataFrame) -> DataFrame:
    """Per movie: raters, mean rating, and the mean after each user's own level is taken out.

    A rating is modelled as overall mean + user offset + movie offset, with squared offsets
    penalised. For given movie offsets the best user offsets are plain averages, and the other way
    round, so the two are computed in turn. An average over n ratings passes on at most
    n / (SHRINKAGE + n) of a change, so the last change bounds how far the result still is from the
    solution. The job ends when that is below ``TOLERANCE``.
    """
    pairs = cut_lineage(ratings.where("userId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
                        .groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")))
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0

    def offsets(key: str, other: str, known: DataFrame) -> DataFrame:
        """The best offset of each ``key`` for the offsets known of ``other``."""
        left = F.col("rating") - mean - F.col("offset")
        return (pairs.join(known, other).groupBy(key)
                .agg((F.sum(left) / (SHRINKAGE + F.count(F.lit(1)))).alias("offset")))

    movies = cut_lineage(pairs.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"),
        (F.sum(F.col("rating") - mean) / (SHRINKAGE + F.count(F.lit(1)))).alias("offset")))
    most = (pairs.groupBy("userId").count().agg(F.max("count")).first()[0] or 0,
            movies.agg(F.max("raters")).first()[0] or 0)
    passed_on = math.prod(n / (SHRINKAGE + n) for n in most)
    current = movies.select("movieId", "offset")
    for _ in range(MAX_ROUNDS):
        users = offsets("userId", "movieId", current)
        updated = cut_lineage(offsets("movieId", "userId", users))
        change = (updated.join(current.withColumnRenamed("offset", "before"), "movieId")
                  .agg(F.max(F.abs(F.col("offset") - F.col("before")))).first()[0] or 0.0)
        current = updated
        if change * passed_on / (1 - passed_on) < TOLERANCE:
            return (movies.drop("offset").join(current, "movieId")
                    .select("movieId", "raters", "mean_rating", (F.col("offset") + mean).alias("score")))
    raise RuntimeError(f"movie offsets still change by {change} after {MAX_ROUNDS} rounds")
