"""Analysis of the song transition graph."""

from pyspark.sql import DataFrame

from tunehouse.analytics.sequences import count_song_transitions
from tunehouse.operators.graph import pagerank


def compute_song_pagerank(
    events: DataFrame, songs: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of every played song, weighting edges by how often one song directly follows another."""
    edges = count_song_transitions(events, songs).toDF("source", "target", "weight")
    return pagerank(edges, iterations).withColumnRenamed("node", "song_id")
