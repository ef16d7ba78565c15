"""Approximate reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunehouse.sketches import audiences, listening
from tunehouse.sources.inputs import Inputs
from tunehouse.storage import Warehouse


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall distinct listeners from persisted daily sketches."""
    daily_df = audiences.daily_audiences(*Inputs(spark, data_dir).staged)
    return audiences.estimate_listeners_by_period(
        Warehouse.fresh(spark).publish(audiences.DAILY_AUDIENCES, daily_df)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared listeners for each pair of the 50 most played artists."""
    return audiences.estimate_audience_overlaps(*Inputs(spark, data_dir).staged)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that account for at least 0.1% of all listens, with approximate counts."""
    return listening.find_heavy_hitter_tracks(Inputs(spark, data_dir).events)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 session lengths for free and paid sessions."""
    return listening.estimate_session_length_quantiles(Inputs(spark, data_dir).events)
