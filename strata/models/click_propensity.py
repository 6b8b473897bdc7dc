"""Click propensity: the chance that an impression context leads to a click.

A logistic regression over one-hot campaign, operating system and UTC hour, trained
with MLlib (distributed L-BFGS), saved as a pipeline model, and scored once per
context seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_hour

CONTEXT = ("campaign_id", "os_type", "event_hour")
# A missing operating system is a context value of its own.
MISSING_OS = "(none)"


def training_rows(events: DataFrame) -> DataFrame:
    """Impressions and clicks with a known time; label 1 for a click."""
    return (events.where(F.col("event_type").isin("impression", "click")
                         & F.col("event_time").isNotNull())
            .select("campaign_id", "os_type",
                    utc_hour("event_time").alias("event_hour"),
                    (F.col("event_type") == "click").cast("double").alias("label"))
            .withColumn("os_key", F.coalesce("os_type", F.lit(MISSING_OS))))


def pipeline(reg_param: float = 1e-4, max_iter: int = 100) -> Pipeline:
    index = StringIndexer(inputCols=["campaign_id", "os_key"],
                          outputCols=["campaign_ix", "os_ix"], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=["campaign_ix", "os_ix", "event_hour"],
                           outputCols=["campaign_vec", "os_vec", "hour_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["campaign_vec", "os_vec", "hour_vec"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[index, encode, assemble, model])


def fit(training: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Train on the labelled rows and save the model when a path is given."""
    model = pipeline().fit(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_contexts(model: PipelineModel, training: DataFrame) -> DataFrame:
    """``p_click`` for every (campaign, os_type, hour) context present in training."""
    contexts = training.select("campaign_id", "os_type", "event_hour", "os_key").distinct()
    return (model.transform(contexts)
            .select(*CONTEXT, vector_to_array("probability")[1].alias("p_click")))


def click_propensity(events: DataFrame, model_path: str | None = None) -> DataFrame:
    training = training_rows(events)
    return score_contexts(fit(training, model_path), training)
