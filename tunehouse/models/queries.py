"""End-to-end model pipelines on a data directory: train before a cutoff, save, score, and evaluate on later data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunehouse.functions.epoch import midnight_ms
from tunehouse.models import embeddings, forecast, propensity, recommender, segments
from tunehouse.sources.inputs import Inputs
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize

MONTH_CUTOFF = datetime.date(2025, 2, 1)
WEEK_CUTOFF = datetime.date(2025, 2, 22)


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = MONTH_CUTOFF
) -> DataFrame:
    """Recommend ten songs per user, excluding songs they played before the cutoff."""
    warehouse = Warehouse.fresh(spark)
    plays = recommender.get_listener_plays(*Inputs(spark, data_dir).staged)
    is_before_cutoff = col("ms") < midnight_ms(cutoff)
    recommender.train(warehouse, plays.filter(is_before_cutoff))
    recommendations = materialize(recommender.recommend(warehouse))
    recommender.evaluate(warehouse, recommendations, plays.filter(~is_before_cutoff))
    return recommendations


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = MONTH_CUTOFF
) -> DataFrame:
    """Return each recently active user's probability of being inactive for four weeks, and the actual outcome."""
    return _predict(spark, data_dir, propensity.CHURN, cutoff).toDF(
        "user_id", "churned", "churn_probability"
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = MONTH_CUTOFF
) -> DataFrame:
    """Return each free user's probability of submitting an upgrade within four weeks, and the actual outcome."""
    return _predict(spark, data_dir, propensity.UPGRADE, cutoff).toDF(
        "user_id", "upgraded", "upgrade_probability"
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's listening shares by time of day and assign the user to one of six segments."""
    warehouse = Warehouse.fresh(spark)
    user_shares = materialize(
        segments.compute_listening_shares(Inputs(spark, data_dir).events)
    )
    segments.train(warehouse, user_shares)
    return segments.assign_segments(warehouse, user_shares)


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = WEEK_CUTOFF
) -> DataFrame:
    """Return forecast and actual listen counts per hour and location for the week starting at the cutoff."""
    week_forecast = materialize(
        forecast.forecast_week(Inputs(spark, data_dir).events, cutoff)
    )
    forecast.evaluate(Warehouse.fresh(spark), week_forecast)
    return week_forecast


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and publish song embeddings, where songs played in similar contexts have similar vectors."""
    vectors = embeddings.learn_song_vectors(*Inputs(spark, data_dir).staged)
    return Warehouse.fresh(spark).publish(embeddings.SONG_VECTORS, vectors)


def _predict(
    spark: SparkSession,
    data_dir: str,
    task: propensity.PredictionTask,
    cutoff: datetime.date,
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    activity = propensity.Activity.of(Inputs(spark, data_dir).events)
    propensity.train(warehouse, task, activity, cutoff)
    predictions = materialize(propensity.score(warehouse, task, activity, cutoff))
    propensity.evaluate(warehouse, task, predictions)
    return predictions.select("user_id", "outcome", "probability")
