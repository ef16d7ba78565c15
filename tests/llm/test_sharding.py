"""Tests for shard packing against a plain-Python best-fit decreasing reference implementation."""

import math
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tunehouse.llm import queries
from tunehouse.llm.balanced_tree import BalancedTree
from tunehouse.llm.sharding import best_fit_decreasing, find_min_capacity, pack_shards

INPUT_SCHEMA = "doc_id long, kind string, bytes long"


def reference_bin_packing(descending_sizes: list[int], capacity: int) -> list[int]:
    free_space, shards = [], []
    for size in descending_sizes:
        shard = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )[1]
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] = max(free_space[shard] - size, 0)
        shards.append(shard)
    return shards


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    keys = []
    for key in range(5000):
        tree.add(key)
        insort(keys, key)
        if rng.random() < 0.4:
            index = bisect_left(keys, bound := rng.randrange(key + 50))
            assert tree.pop_at_least(bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 30))
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    shards = [
        run.shard
        for run in best_fit_decreasing(histogram, capacity)
        for _ in range(run.first, run.last + 1)
    ]
    assert shards == reference_bin_packing(sorted(sizes, reverse=True), capacity)
    assert (
        max(
            reference_bin_packing(
                sorted(sizes, reverse=True), find_min_capacity(histogram, 4)
            ),
            default=0,
        )
        < 4
    )


def test_oversized_group_does_not_leave_shards_empty():
    histogram = [(5000, 1), (10, 700), (1, 700)]
    assert find_min_capacity(histogram, 8) == 1100


def test_pack_shards_handles_nulls_duplicates_and_column_name_collisions(spark):
    rng = random.Random(1)
    rows = [(i, f"g{rng.randrange(150):03}", rng.randint(1, 30)) for i in range(300)]
    rows += [
        (None, None, 5),
        (7, None, None),
        (8, "huge", 10**12),
        (9, "twin", 4),
        (9, "twin", 4),
        (10, "void", -3),
    ]
    sizes = defaultdict(int)
    for _, kind, size in rows:
        sizes[kind] += max(size or 0, 0)
    order = sorted(sizes, key=lambda kind: (-sizes[kind], kind or ""))
    shard_by_kind = dict(
        zip(order, reference_bin_packing([sizes[kind] for kind in order], 200))
    )
    next_slot, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (order.index(row[1]), row[0] or -1)):
        expected.append(
            (
                *row,
                shard_by_kind[row[1]],
                "mine",
                "mine",
                next_slot[shard_by_kind[row[1]]],
            )
        )
        next_slot[shard_by_kind[row[1]]] += 1

    df = spark.createDataFrame(rows, INPUT_SCHEMA).withColumns(
        {name: lit("mine") for name in ("shard", "row", "size")}
    )
    assert Counter(
        map(tuple, pack_shards(df, "kind", "bytes", capacity=200).collect())
    ) == Counter(expected)


def test_pack_shards_handles_empty_input_and_requires_capacity_or_shard_count(spark):
    empty_df = spark.createDataFrame([], INPUT_SCHEMA)
    assert pack_shards(empty_df, "kind", "bytes", shards=8).collect() == []
    with pytest.raises(ValueError):
        pack_shards(empty_df, "kind", "bytes")


def test_documents_fill_eight_balanced_shards_with_duplicates_colocated(
    spark, data_dirs
):
    rows = queries.balanced_shards(spark, data_dirs["medium"]).toPandas()
    totals = rows.groupby("shard")["size"].sum()
    assert list(totals.index) == list(range(8)) and totals.max() < 1.001 * totals.min()
    assert (
        rows.doc_id.is_unique
        and rows.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
