"""K-means segmentation of listeners by the time of day at which they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, count, expr

from tunehouse.events import is_listen, user_events
from tunehouse.functions.epoch import HOUR_MS, period_index
from tunehouse.models import registry
from tunehouse.storage import Warehouse

MODEL = "listener_segments"

_BLOCK_HOURS = 4
SHARE_COLUMNS = tuple(f"share_{hour:02d}" for hour in range(0, 24, _BLOCK_HOURS))


def compute_listening_shares(events: DataFrame) -> DataFrame:
    """Compute each user's listen count and the fraction of listens in each four-hour block of the UTC day."""
    block = period_index("ms", _BLOCK_HOURS * HOUR_MS) % len(SHARE_COLUMNS)
    share_exprs = [
        expr(f"count_if(block = {index}) / count(*) AS {name}")
        for index, name in enumerate(SHARE_COLUMNS)
    ]
    listens = user_events(events.filter(is_listen())).withColumn("block", block)
    return listens.groupBy("user_id").agg(count("*").alias("listens"), *share_exprs)


def train(
    warehouse: Warehouse, user_shares: DataFrame, num_segments: int = 6, seed: int = 7
) -> None:
    """Cluster the output of :func:`compute_listening_shares` and save the centroids.

    The number of segments is capped at the number of distinct feature vectors.
    """
    centroids = [[1 / len(SHARE_COLUMNS)] * len(SHARE_COLUMNS)]
    num_segments = (
        user_shares.select(*SHARE_COLUMNS).distinct().limit(num_segments).count()
    )
    if num_segments > 1:
        vectors = user_shares.select(
            array_to_vector(array(*SHARE_COLUMNS)).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
        # Sort centroids by peak block so that segment IDs tend to stay stable across retraining.
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda c: c.index(max(c)),
        )
    registry.save_parameters(warehouse, MODEL, {"centres": centroids})


def assign_segments(warehouse: Warehouse, user_shares: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid to the output of :func:`compute_listening_shares`.

    Also works for users who were not in the training data.
    """
    squared_distances = [
        expr(
            " + ".join(
                f"pow({share_col} - {value!r}D, 2)"
                for share_col, value in zip(SHARE_COLUMNS, centroid)
            )
        )
        for centroid in registry.load_parameters(warehouse, MODEL)["centres"]
    ]
    distances = array(*squared_distances)
    return user_shares.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
