"""Test generic operators against brute-force results, using settings that force the large and skewed group paths."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.sessions import settings
from tunehouse.functions.geo import EARTH_RADIUS_KM
from tunehouse.operators import (
    graph,
    itemsets,
    nearest,
    numbering,
    sequences,
    similarity,
)
from tunehouse.storage.scratch import materialize, materialize_with_metrics

SMALL_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxRecordsPerFile": "20",
}


@pytest.fixture(scope="module")
def series():
    """Return time-ordered (time, value) pairs for a dense, a sparse and a single-row group."""
    rng = Random(1)
    return {
        key: [
            (time, rng.choice([1, 1, 1, 2, -3]))
            for time in sorted(rng.sample(range(200), size))
        ]
        for key, size in {"dense": 150, "sparse": 12, "single": 1}.items()
    }


@pytest.fixture(scope="module")
def points(spark, series):
    return rows.values(
        spark,
        "key string, time int, value int",
        [(key, *row) for key in series for row in series[key]],
    )


def time_bucket():
    return expr("time div 10")


def test_row_numbers_follow_sort_order_across_files(spark):
    with settings(spark, SMALL_FILES_CONF):
        numbered_df = numbering.number_rows(
            spark.range(300), "number", start=5, order=[desc("id")]
        )
    assert_same_rows(numbered_df, [(299 - offset, 5 + offset) for offset in range(300)])


def test_row_numbers_are_stable_across_input_split_sizes(spark):
    numbered_df = numbering.number_rows(spark.range(0, 100, 1, 5), "number")
    baseline_rows = numbered_df.collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(numbered_df.select("id", "number"), baseline_rows)
    assert sorted(row.number for row in baseline_rows) == list(range(100))


def test_task_retries_do_not_change_counts_or_row_numbers(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(0, 200, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    materialized_df, metrics = materialize_with_metrics(flaky_df, rows=F.count("*"))
    assert metrics == {"rows": 200}
    assert_same_rows(
        numbering.number_stored_rows(materialized_df, "number"),
        [(i, i) for i in range(200)],
    )

    cached_df = flaky_df.persist()
    numbered_df, row_count = numbering.number_for_write(cached_df, "number", start=5)
    assert row_count == 200
    assert_same_rows(
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema),
        [(i, 5 + i) for i in range(200)],
    )
    cached_df.unpersist()


def test_numbering_raises_instead_of_dropping_uncounted_rows(spark):
    materialized_df = materialize(spark.range(0, 10, 1, 2))
    original_counts = numbering._counts
    with patch.object(
        numbering, "_counts", lambda *args: dict([min(original_counts(*args).items())])
    ):
        for numbered_df in (
            numbering.number_stored_rows(materialized_df, "number"),
            numbering.number_for_write(materialized_df, "number")[0],
        ):
            with pytest.raises(Exception, match="were counted"):
                numbered_df.collect()


def test_ranks_continue_across_files(spark, series, points):
    with settings(spark, SMALL_FILES_CONF):
        ranked_df = numbering.rank_in_group(
            points, ["key"], ["time"], "rank", size=F.count("*")
        )
    expected = [
        (key, *row, len(series[key]), rank)
        for key in series
        for rank, row in enumerate(series[key], 1)
    ]
    assert_same_rows(ranked_df, expected)


def test_lead_values_cross_bucket_boundaries(series, points):
    expected = []
    for key, group_rows in series.items():
        times = [time for time, _ in group_rows] + [None] * 3
        expected += [
            (key, *row, *times[i + 1 : i + 4]) for i, row in enumerate(group_rows)
        ]
    assert_same_rows(
        sequences.with_lead_values(
            points, ["key"], ["time"], time_bucket(), "time", ["a", "b", "c"]
        ),
        expected,
    )


def test_running_totals_accumulate_across_buckets(series, points):
    expected = [
        (key, *row, total)
        for key, group_rows in series.items()
        for row, total in zip(group_rows, accumulate(value for _, value in group_rows))
    ]
    assert_same_rows(
        sequences.running_total(
            points, ["key"], ["time"], time_bucket(), "value", "total"
        ),
        expected,
    )


@pytest.mark.parametrize("position, column", [(0, "time"), (1, "value")])
def test_medians_are_exact(series, points, position, column):
    medians_df = sequences.exact_median(
        points, ["key"], column, floor(col(column) / 2), "median"
    )
    assert_same_rows(
        medians_df,
        [
            (key, float(statistics.median(row[position] for row in series[key])))
            for key in series
        ],
    )


def test_value_runs_continue_across_buckets(series, points):
    expected = []
    for key, group_rows in series.items():
        run_starts = [next(run) for _, run in groupby(group_rows, lambda row: row[1])]
        end_times = [time for time, _ in run_starts[1:]] + [None]
        expected += [
            (key, value, i + 1, time, end_times[i])
            for i, (time, value) in enumerate(run_starts)
        ]
    assert_same_rows(
        sequences.value_runs(points, ["key"], "time", time_bucket(), "value"), expected
    )


@pytest.mark.parametrize(
    "wide_above",
    [1000, 25, 0],
    ids=["no wide member", "six wide", "over a hundred wide"],
)
def test_jaccard_neighbours_are_exact(spark, wide_above):
    rng = Random(2)
    sets = {
        item: {
            member
            for member in range(180)
            if rng.random() < (0.9 if member < 2 else 0.5 if member < 6 else 0.025)
        }
        for item in range(170)
    }
    sets |= {item: {0, 1, 2} | {rng.randrange(8)} for item in range(170, 220)}
    expected = []
    for item, members in sets.items():
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other_item,
                len(members & other_members),
            )
            for other_item, other_members in sets.items()
            if other_item != item and len(members & other_members) >= 3
        ]
        top_k = enumerate(sorted(candidates)[:4], 1)
        expected += [
            (item, rank, other_item, overlap, -score)
            for rank, (score, other_item, overlap) in top_k
        ]
    memberships_df = rows.values(
        spark,
        "item int, member int",
        [(item, member) for item in sets for member in sets[item]],
    )
    assert_same_rows(
        similarity.top_jaccard_neighbours(
            memberships_df, 4, 3, wide_above, tile_size=16
        ),
        expected,
    )


def test_candidate_pairs_per_set_are_bounded_for_high_frequency_members(spark):
    num_sets, k = 3000, 10
    all_pairs_df = spark.range(num_sets * 150).selectExpr(
        "id div 150 AS item", "id % 150 AS member"
    )
    memberships_df = all_pairs_df.filter(
        "pmod(xxhash64(item, member), 100) < 5 + item % 60"
    )
    _, candidates_df = similarity.generate_candidate_pairs(
        memberships_df, k, 3, wide_above=128, tile_size=512
    )
    assert num_sets * k / 2 <= candidates_df.count() <= num_sets * (k + 1)


def test_nearest_neighbours_are_exact_in_dense_clusters_and_near_pole_and_antimeridian(
    spark,
):
    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return round(
            2
            * EARTH_RADIUS_KM
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)),
            3,
        )

    rng = Random(3)
    coords = [(48.0, 11.0)] * 30 + [(90.0, 0.0), (90.0, 120.0), (-30.0, 60.0)]
    coords += [
        (rng.gauss(48, stddev), rng.gauss(11, stddev))
        for stddev in (1e-5, 1e-2, 0.5)
        for _ in range(40)
    ]
    coords += [
        (rng.uniform(0, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180))
        for _ in range(30)
    ]
    coords += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    expected = []
    for i, point in enumerate(coords):
        neighbours = sorted(
            (haversine_km(point, other_point), j)
            for j, other_point in enumerate(coords)
            if j != i
        )
        expected += [
            (i, rank, j, km)
            for rank, (km, j) in enumerate(neighbours[:3], 1)
            if km <= 50
        ]
    records = [(i, *point) for i, point in enumerate(coords)]
    actual_df = nearest.nearest_neighbours(
        rows.values(spark, "id int, latitude double, longitude double", records), 3, 50
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "wide", [4, 20], ids=["fewer than the threshold", "more than the threshold"]
)
def test_frequent_itemsets_are_exact_with_baskets_containing_all_items(spark, wide):
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(10), rng.randint(1, 6))) for _ in range(64 - wide)
    ]
    baskets += [list(range(10))] * wide
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 11)
        for items in combinations(basket, size)
    )
    records = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual_df = itemsets.frequent_itemsets(
        rows.values(spark, "basket int, item int", records * 2), 2, 0.1
    )
    assert_same_rows(
        actual_df,
        [
            (list(items), count, count / 64)
            for items, count in counts.items()
            if count >= 6.4
        ],
    )


def test_itemset_mining_handles_baskets_with_hundreds_of_frequent_items(spark):
    # Each item appears in a distinct combination of 4 of the 15 baskets; only items 0 and -1 share all four.
    records = [
        (basket, item)
        for item, baskets in enumerate(combinations(range(15), 4))
        for basket in baskets
    ]
    records += [(basket, -1) for basket in range(4)]
    assert_same_rows(
        itemsets.frequent_itemsets(
            rows.values(spark, "basket int, item int", records), 4, 0
        ),
        [([-1, 0], 4, 4 / 15)],
    )


def test_pagerank_is_unchanged_by_splitting_high_degree_nodes(spark):
    edges = [(0, target, target) for target in range(1, 12)] + [
        (1, 0, 2),
        (1, 1, 1),
        (2, 3, 5),
        (13, 0, 1),
    ]
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = [1 / 14] * 14
    for _ in range(4):
        contributions = [
            sum(score for node, score in enumerate(scores) if node not in out_weights)
            / 14
        ] * 14
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [0.15 / 14 + 0.85 * contribution for contribution in contributions]
    edges_df = rows.values(
        spark, "source int, target int, weight int", [*edges, (12, None, 1)]
    )
    assert_same_rows(
        graph.pagerank(edges_df, iterations=4, part_size=3), enumerate(scores)
    )


def test_connected_components_converge_on_long_chains(spark):
    chain = Random(5).sample(range(40), 40)
    edges_df = rows.values(
        spark,
        "source int, target int",
        [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60)],
    )
    assert_same_rows(
        graph.connected_components(edges_df),
        [*[(node, 0) for node in chain], (50, 50), (51, 50)],
    )


def test_label_propagation_separates_cliques_connected_by_one_edge(spark):
    edges = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 7)]
    labels_df = graph.propagate_labels(
        rows.values(spark, "source int, target int", edges), 10
    )
    assert_same_rows(labels_df, [(node, node // 4 * 4) for node in range(8)])
