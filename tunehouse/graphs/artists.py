"""Artist grouping by shared names, listeners and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tunehouse.analytics.artists import find_similar_artists
from tunehouse.events import SESSION_KEY
from tunehouse.functions.text import fold_text, is_non_empty
from tunehouse.operators.graph import connected_components, propagate_labels
from tunehouse.operators.itemsets import frequent_itemsets
from tunehouse.operators.joins import skew_join
from tunehouse.plays import build_weighted_plays


def find_identity_groups(songs: DataFrame) -> DataFrame:
    """Group artist IDs into connected components linked by shared names, after normalizing case and spacing."""
    names = (
        songs.select("artist_id", fold_text("artist_name").alias("name"))
        .filter(is_non_empty("name"))
        .distinct()
    )
    # Linking each ID to the minimum ID with the same name connects them all with only one edge per ID.
    min_id_per_name = names.groupBy("name").agg(F.min("artist_id").alias("target"))
    edges = skew_join(names, min_id_per_name, "name").selectExpr(
        "artist_id AS source", "target"
    )
    return _with_group_sizes(songs, connected_components(edges)).toDF(
        "artist_id", "group_id", "group_size"
    )


def detect_communities(
    events: DataFrame, songs: DataFrame, iterations: int = 10
) -> DataFrame:
    """Assign each artist to a community using label propagation between artists with similar audiences."""
    edges = find_similar_artists(events, songs).selectExpr(
        "artist_id AS source", "similar_artist_id AS target"
    )
    labels = propagate_labels(edges, iterations)
    return _with_group_sizes(songs, labels).toDF(
        "artist_id", "community_id", "community_size"
    )


def find_frequent_artist_sets(
    events: DataFrame,
    songs: DataFrame,
    min_sessions: int = 10,
    min_support: float = 1e-4,
) -> DataFrame:
    """Find all frequent itemsets of two or more artists played in the same session."""
    plays = build_weighted_plays(events, songs).filter(is_non_empty("user_id"))
    basket_items = plays.select(
        struct(*SESSION_KEY).alias("basket"), col("artist_id").alias("item")
    )
    return frequent_itemsets(basket_items, min_sessions, min_support).selectExpr(
        "array_join(items, ',') AS artist_ids",
        "size(items) AS set_size",
        "baskets AS sessions",
        "support",
    )


def _with_group_sizes(songs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each catalogue artist's group and group size. Unassigned artists form singleton groups."""
    members = (
        songs.select("artist_id")
        .distinct()
        .join(assignments.toDF("artist_id", "group"), "artist_id", "left")
        .withColumn("group", coalesce("group", "artist_id"))
    )
    return skew_join(members, members.groupBy("group").count(), "group").select(
        "artist_id", "group", "count"
    )
