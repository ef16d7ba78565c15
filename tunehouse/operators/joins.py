"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from tunehouse.session import compute_task_count

_SAMPLE_FRACTION = 0.01
# Salt at most this many keys per shuffle partition; any less frequent key is a small part of its partition.
_SALTED_KEYS_PER_PARTITION = 4
_ROWS_PER_SALT = 2_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys are split across multiple tasks.

    Spark broadcasts a side that is under the broadcast threshold. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That rules out the common case of joining rows to their own
    per-key aggregate. Adding a hash of the key to the join keys forces dedicated shuffles, so
    the split always applies. The key columns must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    estimate_on: DataFrame | None = None,
) -> DataFrame:
    """Run a salted :func:`skew_join` (inner, left, semi or anti) for a left side that may have duplicate rows.

    AQE detects skew from compressed partition sizes, and duplicates compress to almost nothing.
    So unless ``right`` is small enough to broadcast, hot keys are first estimated from a sample.
    Their left rows are salted by source partition ID, which is stable across task retries, and
    their right rows are replicated for every salt. The estimate affects only performance, so
    ``estimate_on`` can be a DataFrame that is cheaper to compute than ``left`` and has similar keys.
    """
    may_need_salt = not left.isStreaming and not _will_be_broadcast(right)
    salt_counts = (
        _salts_per_hot_key(left if estimate_on is None else estimate_on, keys)
        if may_need_salt
        else {}
    )
    if not salt_counts:
        return skew_join(left, right, keys, how)
    salt_lookup = broadcast(
        left.sparkSession.createDataFrame(
            pa.table({"_key": list(salt_counts), "_salts": list(salt_counts.values())})
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = (
            df.withColumn("_key", xxhash64(*keys))
            .join(salt_lookup, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_key", "_salts"
        )

    salted_left = add_salt(left, "spark_partition_id() % _salts")
    replicated_right = add_salt(right, "explode(sequence(0, _salts - 1))")
    return skew_join(salted_left, replicated_right, [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salts_per_hot_key(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count by key hash for the most frequent keys that need more than one task."""
    sample_counts = (
        df.select(*keys)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )
    max_hot_keys = _SALTED_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key_hash: compute_task_count(
            df.sparkSession, int(count / _SAMPLE_FRACTION), _ROWS_PER_SALT
        )
        for key_hash, count in sample_counts.orderBy(desc("count")).take(max_hot_keys)
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
