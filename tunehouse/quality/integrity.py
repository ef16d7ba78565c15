"""Referential integrity checks between the fact table and its dimensions, which have no key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tunehouse.operators.joins import union_all
from tunehouse.plans.star import Star
from tunehouse.schema import DIMENSIONS


def audit_joins(star: Star) -> DataFrame:
    """Report orphaned plays and join fan-out for each dimension.

    ``fan_out`` is the average number of joined rows per play and ``max_fan_out`` is the maximum.
    Both are computed from per-key counts without running the join, whose output would grow
    quadratically with a user's event count.
    """
    stack_args = ", ".join(
        f"'{spec.name}', string({spec.sort_key})" for spec in DIMENSIONS
    )
    fact_keys = star.songplay.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, key)"
    )
    dimension_keys = union_all(
        getattr(star, spec.name).selectExpr(
            f"'{spec.name}' AS dimension", f"string({spec.sort_key}) AS key"
        )
        for spec in DIMENSIONS
    )
    key_counts = (
        fact_keys.withColumn("is_play", lit(True))
        .unionByName(dimension_keys.withColumn("is_play", lit(False)))
        .groupBy("dimension", "key")
        .agg(
            expr("count_if(is_play) AS plays"), expr("count_if(NOT is_play) AS copies")
        )
        .filter("plays > 0")
    )
    return key_counts.groupBy("dimension").agg(
        F.sum("plays").alias("plays"),
        expr("sum(IF(copies = 0, plays, 0)) AS orphan_plays"),
        expr("sum(double(plays) * copies) / sum(plays) AS fan_out"),
        F.max("copies").alias("max_fan_out"),
    )
