"""Song embeddings learned from play order within sessions, for song radio and similarity search.

Songs played within a few positions of each other form a co-occurrence matrix, which is factorized
by implicit-feedback ALS. This is the idea behind word2vec, but Spark's ``Word2Vec`` holds every
vector on one machine, whereas ALS keeps them partitioned. Every iteration sends each vector to
many tasks, so each one is checkpointed to release its shuffle files.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    desc,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from tunehouse.analytics.sequences import build_song_sequences
from tunehouse.functions.columns import let
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_rows
from tunehouse.storage import TableSpec
from tunehouse.storage.scratch import Workspace, checkpointing

SONG_VECTORS = TableSpec(
    "song_vectors",
    {"song_id": "string", "neighbours": "bigint", "vector": "array<float>"},
)

_PAIRS_PER_BLOCK = 5_000_000


def learn_song_vectors(
    events: DataFrame,
    songs: DataFrame,
    size: int = 32,
    window_size: int = 3,
    iterations: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Learn a unit-length ``vector`` for each catalogue song. The dot product of two is their cosine similarity.

    ``neighbours`` is the number of distinct songs played within ``window_size`` positions of the song,
    and indicates how reliable its vector is. A song with no neighbours falls back to the normalized mean
    vector of its artist's songs, then of all songs. If there are no training pairs, all vectors are zero.
    """
    with Workspace(events.sparkSession) as workspace:
        embeddings = workspace.keep(
            _factorize(workspace, events, songs, size, window_size, iterations, seed)
        )
    catalogue = (
        songs.groupBy("song_id")
        .agg(F.min("artist_id").alias("artist_id"))
        .join(embeddings, "song_id", "left")
    )
    mean_vector = array(*[zeroifnull(avg(col("vector")[dim])) for dim in range(size)])
    artist_means = (
        catalogue.filter("vector IS NOT NULL")
        .groupBy("artist_id")
        .agg(mean_vector.alias("of_artist"))
    )
    fallback = _l2_normalize(
        coalesce("of_artist", lit(embeddings.agg(mean_vector).first()[0]))
    )
    return skew_join(catalogue, artist_means, "artist_id", "left").select(
        "song_id",
        zeroifnull("neighbours").alias("neighbours"),
        coalesce("vector", fallback).alias("vector"),
    )


def _factorize(
    workspace: Workspace,
    events: DataFrame,
    songs: DataFrame,
    size: int,
    window_size: int,
    iterations: int,
    seed: int,
) -> DataFrame:
    spark = events.sparkSession
    lead_columns = [f"after_{offset}" for offset in range(1, window_size + 1)]
    symmetric_pairs_sql = ", ".join(
        f"song_id, {name}, {1 / offset}D, {name}, song_id, {1 / offset}D"
        for offset, name in enumerate(lead_columns, 1)
    )
    pairs, metrics = workspace.store_measured(
        build_song_sequences(events, songs, lead_columns)
        .selectExpr(
            f"stack({2 * window_size}, {symmetric_pairs_sql}) AS (song_id, context_id, closeness)"
        )
        .filter("song_id <> context_id")
        .groupBy("song_id", "context_id")
        .agg(log1p(F.sum("closeness")).alias("rating")),
        pairs=F.count("*"),
    )
    if not metrics["pairs"]:
        return SONG_VECTORS.empty(spark)

    song_index = number_rows(
        pairs.groupBy("song_id").agg(F.count("*").alias("neighbours")), "id"
    )
    ratings = skew_join(
        pairs, song_index.selectExpr("song_id", "id AS user"), "song_id"
    )
    ratings = skew_join(
        ratings,
        song_index.selectExpr("song_id AS context_id", "id AS item"),
        "context_id",
    )
    ratings = workspace.store(
        ratings.selectExpr("user", "item", "float(rating) AS rating")
    )
    workspace.release(pairs)

    num_blocks = max(
        spark.sparkContext.defaultParallelism, metrics["pairs"] // _PAIRS_PER_BLOCK
    )
    als = ALS(
        rank=size,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=100.0,
        regParam=0.1,
        seed=seed,
    )
    with checkpointing(spark):
        factors = (
            als.setNumBlocks(num_blocks)
            .setCheckpointInterval(1)
            .fit(ratings)
            .userFactors
        )
    return song_index.join(
        factors.select("id", _l2_normalize(col("features")).alias("vector")), "id"
    ).drop("id")


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return transform(
            vector, lambda x: zeroifnull(try_divide(x, norm)).cast("float")
        )

    return let(
        sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)), divide_by_norm
    )


def find_similar_songs(vectors: DataFrame, song_id: str, count: int = 10) -> DataFrame:
    """Return the songs most similar to ``song_id`` with their ``similarity``, or no rows if it has no vector."""
    query_vector = vectors.filter(col("song_id") == song_id).select("vector").scalar()
    products = zip_with("vector", "seed", lambda x, y: x * y)
    candidates = (
        vectors.filter(col("song_id") != song_id)
        .withColumn("seed", query_vector)
        .filter("seed IS NOT NULL")
    )
    scored = candidates.select(
        "song_id",
        aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("similarity"),
    )
    return scored.orderBy(desc("similarity"), "song_id").limit(count)
