"""Bin-pack indivisible groups of rows into fixed-capacity shards using best-fit decreasing.

Groups are processed in descending size order. Each is assigned to the shard with the least remaining
capacity that still fits it, looked up in a balanced tree. That shard remains the best fit for further
groups of the same size until it is full, so the packing depends only on the histogram of group sizes.
Only that histogram is collected to the driver; ``n`` bytes yield at most ``sqrt(2 n)`` distinct sizes.
Group sizing, sorting, shard assignment and row numbering are distributed, even within a very large group.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, struct

from tunehouse.llm.balanced_tree import BalancedTree
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_stored_rows, rank_in_group
from tunehouse.storage.scratch import Workspace

Histogram = Sequence[tuple[int, int]]

_POSITIONS_PER_BLOCK = 64


class ShardAssignment(NamedTuple):
    """An inclusive range of group positions, in descending size order, assigned to one shard."""

    first: int
    last: int
    shard: int


def pack_shards(
    df: DataFrame,
    group_col: str,
    size_col: str,
    id_col: str = "doc_id",
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous from 0, overwriting any such columns.

    Pass either the ``capacity`` per shard or a number of ``shards``; the latter searches for the
    minimum capacity that fits in that many shards, which keeps them balanced. A group that exceeds
    the capacity gets its own shard. Rows in a group get consecutive slots, ordered by id.

    Rows with a null group key form one group, null and negative sizes count as 0, and duplicate rows
    are each counted and assigned a slot. Ties in group size are broken by group key. All columns are
    shuffled, so pass a narrow DataFrame and join the result back to the texts.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = greatest(df[size_col].cast("long"), lit(0))
    group_key = struct(df[group_col].alias("key"))
    with Workspace(df.sparkSession) as workspace:
        keyed_df = workspace.store(
            df.select(
                struct("*").alias("row"),
                group_key.alias("group"),
                size.alias("size"),
                df[id_col].alias("id"),
            )
        )
        group_sizes_df = keyed_df.groupBy("group").agg(F.sum("size").alias("size"))
        groups_df = workspace.store(group_sizes_df.orderBy(desc("size"), "group"))
        histogram = sorted(
            map(tuple, groups_df.groupBy("size").count().collect()), reverse=True
        )
        assignments = list(
            best_fit_decreasing(
                histogram, capacity or find_min_capacity(histogram, shards)
            )
        )
        assigned_df = workspace.store(
            skew_join(
                keyed_df,
                _place(number_stored_rows(groups_df, "place"), assignments),
                "group",
            )
        )
        ranked_df = rank_in_group(
            assigned_df.drop("group"), ["shard"], ["place", "id"], "rank"
        )
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("rank") - 1)
    )
    return ranked_df.select(row.alias("row")).select("row.*")


def best_fit_decreasing(
    histogram: Histogram, capacity: int
) -> Iterator[ShardAssignment]:
    """Yield shard assignments for a histogram of ``(size, group count)`` pairs sorted by descending size."""
    shards_by_free_space = BalancedTree()
    num_shards = 0
    num_assigned = 0
    for size, num_pending in histogram:
        while num_pending:
            free_space, shard = shards_by_free_space.pop_at_least((size, 0)) or (
                capacity,
                num_shards,
            )
            num_groups = (
                min(num_pending, max(free_space // size, 1)) if size else num_pending
            )
            shards_by_free_space.add((max(free_space - num_groups * size, 0), shard))
            yield ShardAssignment(num_assigned, num_assigned + num_groups - 1, shard)
            num_shards = max(num_shards, shard + 1)
            num_assigned = num_assigned + num_groups
            num_pending = num_pending - num_groups


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Binary-search for a locally minimal capacity at which the groups fit in at most ``shards`` shards."""

    def fits(capacity: int) -> bool:
        return all(
            assignment.shard < shards
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    # Start the search from the average shard size after giving each oversized group its own shard.
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    lower_bound = max(math.ceil(remaining_size / remaining_shards), 1)
    slack = 1
    while not fits(lower_bound + slack):
        slack *= 4
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=fits
    )


def _place(groups_df: DataFrame, assignments: Sequence[ShardAssignment]) -> DataFrame:
    """Look up each numbered group's shard with a range join, binned by position to limit candidates per group."""
    columns = {
        name: pa.array([assignment[i] for assignment in assignments], pa.int64())
        for i, name in enumerate(ShardAssignment._fields)
    }
    blocks_df = groups_df.sparkSession.createDataFrame(pa.table(columns)).selectExpr(
        "*",
        f"explode(sequence(first div {_POSITIONS_PER_BLOCK}, last div {_POSITIONS_PER_BLOCK})) AS block",
    )
    candidates_df = groups_df.withColumn(
        "block", expr(f"place div {_POSITIONS_PER_BLOCK}")
    ).join(blocks_df, "block")
    return candidates_df.filter("place BETWEEN first AND last").select(
        "group", "place", "shard"
    )
