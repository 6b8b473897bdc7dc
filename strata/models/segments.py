"""Customer risk segments: k-means over standardized risk drivers and loan totals."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("monthly_salary", "current_debt", "health_score", "loan_count", "total_loan_amount")


def customer_features(drivers: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per customer with current (silver) risk drivers and loan totals.

    ``drivers`` is the silver driver table (filled, one row per customer) and ``loans``
    the silver loan table; a customer without loans has zero totals.
    """
    totals = (loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("loan_count"),
                   F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_loan_amount")))
    return (drivers.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.col("monthly_salary").cast("double").alias("monthly_salary"),
                    "current_debt", F.col("health_score").cast("double").alias("health_score"))
            .join(totals, "customer_id", "left")
            .fillna({"loan_count": 0, "total_loan_amount": 0.0}))


def fit(features: DataFrame, k: int = 4, seed: int = 7,
        model_path: str | None = None) -> PipelineModel:
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="error"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")]
    model = Pipeline(stages=stages).fit(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def customer_segments(drivers: DataFrame, loans: DataFrame, k: int = 4,
                      model_path: str | None = None) -> DataFrame:
    features = customer_features(drivers, loans)
    model = fit(features, k, model_path=model_path)
    return model.transform(features).select("customer_id", "segment", *FEATURES)
