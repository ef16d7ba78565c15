"""Entry points that run the graph jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunehouse.graphs import artists, songs
from tunehouse.sources.inputs import Inputs


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by their PageRank in the song transition graph."""
    return songs.compute_song_pagerank(*Inputs(spark, data_dir).staged)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs linked directly or transitively by shared names to find candidate duplicates."""
    return artists.find_identity_groups(Inputs(spark, data_dir).songs)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists with shared listeners as a proxy for genre, which the catalogue lacks."""
    return artists.detect_communities(*Inputs(spark, data_dir).staged)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of artists frequently played in the same session, for use as playlist seeds."""
    return artists.find_frequent_artist_sets(*Inputs(spark, data_dir).staged)
