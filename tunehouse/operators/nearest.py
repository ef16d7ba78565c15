"""Exact nearest neighbours on the globe, at a cost that does not depend on how crowded a city is.

Positions become points in space and are counted in nested cubic grids, whose cells double in
width from level to level. The finest cell around a position that holds enough points bounds how
far its neighbours can be. The position then searches the grid whose cells are just wide enough
for that distance: fine in a city, coarse in a desert, and never more than eight cells.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    sequence,
)

from tunehouse.functions.geo import to_cartesian_km, great_circle_km
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import top_per_group
from tunehouse.storage.scratch import materialize

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ("latitude", "longitude")
_CELL_KEY = ("level", *(f"cell_{axis}" for axis in _AXES))

# Distances are ranked after rounding to metres, so a point this much farther away can still tie.
_TIE_TOLERANCE_KM = 0.0015


def nearest_neighbours(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """For each point, the ``k`` nearest others within ``max_km``, which should be a few thousand at most.

    Args:
        points: Rows of a unique ``id`` and a valid ``latitude`` and ``longitude`` in degrees.

    Returns:
        ``id``, ``rank`` (from 1), ``neighbour`` and the great-circle ``distance_km``, rounded to
        metres. Ties go to the smaller neighbour.
    """
    points = materialize(
        points.select("id", *_COORDINATE_COLUMNS).withColumns(
            to_cartesian_km(*_COORDINATE_COLUMNS)
        )
    )
    # The search is per place, for k + 1 ids since one may be the asker. Further ids in the same
    # place lose every tie and are never anyone's neighbours.
    targets = top_per_group(points, _COORDINATE_COLUMNS, ["id"], k + 1, "position")

    widest_km = 2 * (max_km + _TIE_TOLERANCE_KM)
    finest_level = max(0, math.floor(math.log2(widest_km / (2 * _TIE_TOLERANCE_KM))))
    width = widest_km / F.pow(2.0, "level")
    gridded = targets.withColumn(
        "level", explode(sequence(lit(0), lit(finest_level)))
    ).withColumns({f"cell_{axis}": floor(col(axis) / width) for axis in _AXES})

    probes = _compute_search_radii(gridded, k + 1, max_km)
    level = floor(log2(widest_km / (2 * col("radius")))).cast("int")
    probes = probes.withColumn(
        "level", greatest(least(level, lit(finest_level)), lit(0))
    )
    for axis in _AXES:
        low, high = (
            floor((col(axis) + sign * col("radius")) / width) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(sequence(low, high)))

    found = gridded.selectExpr(
        *_CELL_KEY,
        "id AS neighbour",
        "latitude AS other_latitude",
        "longitude AS other_longitude",
    )
    distance = F.round(
        great_circle_km(*_COORDINATE_COLUMNS, "other_latitude", "other_longitude"), 3
    )
    candidates = (
        skew_join(probes, found, _CELL_KEY)
        .select(*_COORDINATE_COLUMNS, "neighbour", distance.alias("distance_km"))
        .filter(col("distance_km") <= max_km)
    )
    closest_first = ["distance_km", "neighbour"]
    per_place = top_per_group(
        candidates, _COORDINATE_COLUMNS, closest_first, k + 1, "position"
    )
    per_point = skew_join(points, per_place, _COORDINATE_COLUMNS).filter(
        "id <> neighbour"
    )
    return top_per_group(per_point, ["id"], closest_first, k, "rank").select(
        "id", "rank", "neighbour", "distance_km"
    )


def _compute_search_radii(gridded: DataFrame, wanted: int, max_km: float) -> DataFrame:
    """Per place, a straight-line ``radius`` that is sure to take in its ``wanted`` nearest points."""
    bounds = [
        extreme(axis).alias(f"{axis}_{extreme.__name__}")
        for axis in _AXES
        for extreme in (F.min, F.max)
    ]
    full_cells = (
        gridded.groupBy(*_CELL_KEY)
        .agg(count("*").alias("points"), *bounds)
        .filter(col("points") >= wanted)
    )

    def farthest(axis: str) -> Column:
        return greatest(col(axis) - col(f"{axis}_min"), col(f"{axis}_max") - col(axis))

    far_corner = hypot(hypot(farthest("x"), farthest("y")), farthest("z"))
    return (
        skew_join(gridded.filter("position = 1"), full_cells, _CELL_KEY, "left")
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(
            (least(F.min(far_corner), lit(max_km)) + _TIE_TOLERANCE_KM).alias("radius")
        )
    )
