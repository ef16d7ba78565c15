"""Song recommendations based on each listener's artist preferences.

A listener is modelled as picking an artist in proportion to their past plays, and then one of
that artist's songs in proportion to its listener count; every history is smoothed with a popularity
prior. Songs are ranked in candidate pools (the ``shelf`` column): one per artist and one global pool.
Scores decrease with rank, so the exact top unheard songs are found by reading only enough of each
pool to cover the songs already heard plus the number requested. This avoids a user-song cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    when,
)

from tunehouse.functions.text import is_non_empty
from tunehouse.models import registry
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import rank_in_group, top_per_group
from tunehouse.plays import build_weighted_plays
from tunehouse.storage import TableSpec, Warehouse

MODEL = "recommender"

USER_SONG_PLAYS = TableSpec(
    "recommender_heard",
    {
        "user_id": "string",
        "song_id": "string",
        "artist_id": "string",
        "plays": "bigint",
    },
)
CANDIDATE_POOLS = TableSpec(
    "recommender_shelves",
    {
        "shelf": "string",
        "place": "bigint",
        "song_id": "string",
        "listeners": "bigint",
        "shelf_songs": "bigint",
        "shelf_listeners": "bigint",
    },
)
USER_PREFERENCES = TableSpec(
    "recommender_tastes",
    {
        "user_id": "string",
        "shelf": "string",
        "plays": "bigint",
        "songs_heard": "bigint",
        "songs_unheard": "bigint",
    },
)

_GLOBAL_POOL = "all"
# Pseudo-count of popular-song plays added to every user's history.
_PRIOR_PLAYS = 20
# Pseudo-count added to each artist's listener total, so an obscure artist's only song does not get probability 1.
_PRIOR_LISTENERS = 10
_RANKS_PER_BUCKET = 10_000


def get_listener_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return plays with a non-empty user ID for training and evaluation, with the timestamp in ``ms``."""
    return build_weighted_plays(events, songs).filter(is_non_empty("user_id"))


def train(warehouse: Warehouse, plays: DataFrame) -> None:
    """Train on the output of :func:`get_listener_plays` and save the model as three tables."""
    user_song_plays = warehouse.publish(
        USER_SONG_PLAYS,
        plays.groupBy("user_id", "song_id").agg(
            F.min("artist_id").alias("artist_id"), F.sum("plays").alias("plays")
        ),
    )
    pool_key = explode(array(lit(_GLOBAL_POOL), concat(lit("artist/"), "artist_id")))
    listener_counts = user_song_plays.groupBy("song_id").agg(
        F.min("artist_id").alias("artist_id"), F.count("*").alias("listeners")
    )
    ranked_songs = rank_in_group(
        listener_counts.select(pool_key.alias("shelf"), "song_id", "listeners"),
        ["shelf"],
        [desc("listeners"), "song_id"],
        "place",
        shelf_songs=F.count("*"),
        shelf_listeners=F.sum("listeners"),
    )
    candidate_pools = warehouse.publish(CANDIDATE_POOLS, ranked_songs)
    preferences = (
        skew_join(
            user_song_plays,
            candidate_pools.select("song_id", "shelf", "shelf_songs"),
            "song_id",
        )
        .groupBy("user_id", "shelf")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("songs_heard"),
            (F.max("shelf_songs") - F.count("*")).alias("songs_unheard"),
        )
        .filter("songs_unheard > 0")
    )
    warehouse.publish(USER_PREFERENCES, preferences)


def recommend(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the saved model's top unheard songs per user: ``user_id``, ``rec_rank``, ``song_id``, ``score``."""
    total_listeners = max(warehouse.read(USER_SONG_PLAYS).count(), 1)
    artist_affinity = when(
        col("shelf") != _GLOBAL_POOL,
        col("plays") / (col("shelf_listeners") + _PRIOR_LISTENERS),
    )
    score = col("listeners") * (
        artist_affinity.otherwise(0.0) + _PRIOR_PLAYS / total_listeners
    )
    candidates = _generate_candidates(
        warehouse, warehouse.read(USER_PREFERENCES), count
    )
    return _select_top_unheard(
        warehouse,
        candidates.groupBy("user_id", "song_id").agg(F.max(score).alias("score")),
        count,
    )


def recommend_popular(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the baseline: each user's unheard songs with the most listeners, in the schema of :func:`recommend`."""
    candidates = _generate_candidates(
        warehouse,
        warehouse.read(USER_PREFERENCES).filter(col("shelf") == _GLOBAL_POOL),
        count,
    )
    return _select_top_unheard(
        warehouse,
        candidates.selectExpr("user_id", "song_id", "double(listeners) AS score"),
        count,
    )


def evaluate(
    warehouse: Warehouse,
    recommendations: DataFrame,
    holdout_plays: DataFrame,
    count: int = 10,
) -> dict:
    """Report how many recommendations appear in the holdout plays, for the model and the popularity baseline."""
    all_recommendations = recommendations.withColumn("is_model", lit(True)).unionByName(
        recommend_popular(warehouse, count).withColumn("is_model", lit(False))
    )
    hits = all_recommendations.join(
        holdout_plays.select("user_id", "song_id").distinct(),
        ["user_id", "song_id"],
        "left_semi",
    )
    metrics = hits.selectExpr(
        "count_if(is_model) AS model_hits", "count_if(NOT is_model) AS baseline_hits"
    )
    return registry.report_quality(warehouse, MODEL, metrics.first().asDict())


def _generate_candidates(
    warehouse: Warehouse, preferences: DataFrame, count: int
) -> DataFrame:
    """Return enough top-ranked songs per user and candidate pool to include ``count`` unheard ones."""
    # Bucket the ranks and repartition to avoid skew, since one user may have heard most of the catalogue.
    rank_buckets = (
        preferences.withColumn(
            "last", col("songs_heard") + least("songs_unheard", lit(count))
        )
        .withColumn("first", expr(f"explode(sequence(1, last, {_RANKS_PER_BUCKET}))"))
        .repartition("user_id", "shelf", "first")
    )
    bucket_ranks_sql = f"sequence(first, least(first + {_RANKS_PER_BUCKET - 1}, last))"
    candidate_ranks = rank_buckets.withColumn("place", explode(expr(bucket_ranks_sql)))
    return skew_join(
        candidate_ranks, warehouse.read(CANDIDATE_POOLS), ["shelf", "place"]
    )


def _select_top_unheard(
    warehouse: Warehouse, scored_candidates: DataFrame, count: int
) -> DataFrame:
    unheard = scored_candidates.join(
        warehouse.read(USER_SONG_PLAYS), ["user_id", "song_id"], "left_anti"
    )
    top_songs = top_per_group(
        unheard, ["user_id"], [desc("score"), "song_id"], count, "rec_rank"
    )
    return top_songs.select("user_id", "rec_rank", "song_id", "score")
