"""Exact top-k Jaccard similarity search over sets, with no cap on member frequency.

Counting shared members with a self-join is quadratic in each member's frequency, so all
high-frequency ("wide") members, those in more than 1/64 of all sets, are excluded from the join.
They are encoded in a bitmask per set instead. The bitmasks use no more space than the memberships
they replace, and a single popcount instruction covers 64 wide members of a pair.

Pairs that share only wide members need a separate search. Among sets with the same size and
bitmask, only the first ``k + 1`` can qualify as neighbours this way. These representatives are
sorted by size and grouped into tiles. Searching a set's own ("home") tile gives a lower bound on
its ``k``-th highest similarity, which is used to prune the other tiles by set size. The search
yields at most ``k + 1`` candidates per set.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
)

from tunehouse.functions.columns import with_pushdown_barrier
from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_rows, number_stored_rows, top_per_group
from tunehouse.session import compute_task_count
from tunehouse.storage.scratch import materialize, materialize_with_metrics

_BITS_PER_WORD = 64
_SETS_PER_STRIP = 128
_PAIRS_PER_TASK = 5_000_000
_SIZE_CLASSES_PER_DOUBLING = 8
_MAX_SET_SIZE = 2**40


def top_jaccard_neighbours(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    wide_above: int = 128,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each set's ``k`` nearest neighbours among sets sharing at least ``min_shared`` members with it.

    Args:
        memberships: Rows of ``item`` (the set id) and ``member``, both non-null. Duplicates are ignored.
        k: Number of neighbours to keep. Ties are broken by ascending neighbour id.
        min_shared: Minimum intersection size for a neighbour. Must be at least 1.
        wide_above: Members in at most this many sets are never wide. Like ``tile_size``, it only affects performance.

    Returns:
        ``item``, ``rank`` (1-based), ``neighbour``, ``shared`` and ``similarity``.
    """
    items, pairs = generate_candidate_pairs(
        memberships, k, min_shared, wide_above, tile_size
    )
    neighbours = items.selectExpr(
        "item AS neighbour", "size AS neighbour_size", "mask AS neighbour_mask"
    )
    wide_shared = "aggregate(zip_with(mask, neighbour_mask, (a, b) -> bit_count(a & b)), 0, (sum, bits) -> sum + bits)"
    scored_pairs = (
        skew_join(
            skew_join(pairs, items, "item").filter(
                f"narrow_shared + wide >= {min_shared}"
            ),
            neighbours,
            "neighbour",
        )
        .withColumn(
            "shared", with_pushdown_barrier(expr(f"narrow_shared + {wide_shared}"))
        )
        .filter(col("shared") >= min_shared)
        .selectExpr(
            "stack(2, item, neighbour, neighbour, item) AS (item, neighbour)",
            "shared",
            "shared / (size + neighbour_size - shared) AS similarity",
        )
    )
    ranked_pairs = top_per_group(
        scored_pairs, ["item"], [desc("similarity"), "neighbour"], k, "rank"
    )
    return ranked_pairs.select("item", "rank", "neighbour", "shared", "similarity")


def generate_candidate_pairs(
    memberships: DataFrame, k: int, min_shared: int, wide_above: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets (with ``size``, ``mask`` and ``wide`` member count) and the deduplicated candidate pairs."""
    memberships, metrics = materialize_with_metrics(
        memberships.select("item", "member").distinct(),
        sets=approx_count_distinct("item"),
    )
    is_wide = col("count") > max(wide_above, metrics["sets"] // _BITS_PER_WORD)
    wide_members, metrics = materialize_with_metrics(
        memberships.groupBy("member").count().filter(is_wide), bits=F.count("*")
    )
    indexed_memberships = skew_join(
        memberships,
        number_stored_rows(wide_members, "bit").drop("count"),
        "member",
        "left",
    )
    items = materialize(
        _with_bitmasks(indexed_memberships, metrics["bits"]).filter(
            col("size") >= min_shared
        )
    )

    narrow_memberships = skew_join(
        indexed_memberships.filter("bit IS NULL"), items, "item", "left_semi"
    )
    pairs = _generate_cooccurrences(narrow_memberships).selectExpr(
        "item", "neighbour", "1 AS narrow"
    )
    if metrics["bits"] >= min_shared:
        bitmask_pairs = _find_candidates_by_bitmask(
            items.filter(col("wide") >= min_shared), k, min_shared, tile_size
        )
        pairs = pairs.union(
            bitmask_pairs.selectExpr(
                "least(item, neighbour)", "greatest(item, neighbour)", "0"
            )
        )
    return items, pairs.groupBy("item", "neighbour").agg(
        F.sum("narrow").alias("narrow_shared")
    )


def _with_bitmasks(indexed_memberships: DataFrame, num_bits: int) -> DataFrame:
    mask_words = indexed_memberships.groupBy(
        "item", expr(f"coalesce(bit div {_BITS_PER_WORD}, -1) AS word")
    ).agg(
        F.count("*").alias("members"),
        expr(f"bit_or(shiftleft(1L, int(bit % {_BITS_PER_WORD}))) AS bits"),
    )
    count_exprs = ("sum(members) AS size", "sum(IF(word < 0, 0, members)) AS wide")
    items = mask_words.groupBy("item").agg(
        *map(expr, count_exprs),
        expr("map_from_entries(collect_list((word, bits))) AS words"),
    )
    mask_expr = f"transform(sequence(0L, {max(num_bits - 1, 0) // _BITS_PER_WORD}L), word -> coalesce(words[word], 0)) AS mask"
    return items.selectExpr("item", "size", "wide", mask_expr)


def _generate_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Return one row per shared ``member`` for each pair with ``item < neighbour``.

    The self-join is salted on ``strip`` to spread each member's items across tasks. The partition
    count is based on the output size, which adaptive query execution cannot predict from the input.
    """
    member_counts, metrics = materialize_with_metrics(
        memberships.groupBy("member").count().filter("count > 1"),
        pairs=expr("sum(count * (count - 1) div 2)"),
    )
    num_partitions = compute_task_count(
        memberships.sparkSession, metrics["pairs"] or 0, _PAIRS_PER_TASK
    )
    counted_df = skew_join(memberships, member_counts, "member").withColumn(
        "strips", ceil(col("count") / _SETS_PER_STRIP)
    )
    left_df = counted_df.selectExpr(
        "member", "item", "pmod(xxhash64(item), strips) AS strip"
    )
    right_df = counted_df.selectExpr(
        "member", "item AS neighbour", "explode(sequence(0L, strips - 1)) AS strip"
    )
    left_df, right_df = (
        df.repartition(num_partitions, "member", "strip") for df in (left_df, right_df)
    )
    return (
        left_df.join(right_df.hint("merge"), ["member", "strip"])
        .filter("item < neighbour")
        .drop("strip")
    )


def _find_candidates_by_bitmask(
    items: DataFrame, k: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return up to ``k + 1`` most similar candidates per set, counting only wide members as shared."""
    representatives = top_per_group(items, ["size", "mask"], ["item"], k + 1, "turn")
    representatives = number_rows(
        representatives, "place", order=["size", "mask", "item"]
    ).withColumn("tile", expr(f"place div {tile_size}"))
    tiles = representatives.groupBy("tile").agg(
        sort_array(collect_list(struct("item", "size", "mask"))).alias("members")
    )
    probes = representatives.filter("turn = 1").withColumnRenamed("tile", "home")
    schema = probes.selectExpr(
        "item AS probe", "item AS neighbour", "0D AS likeness"
    ).schema.toNullable()

    def search_tiles(tile_probes: DataFrame) -> DataFrame:
        probe_groups = tile_probes.groupBy("tile", "home").agg(
            collect_list(struct("item", "size", "mask", "floor")).alias("probes")
        )
        return skew_join(probe_groups, tiles, "tile").mapInArrow(
            partial(_find_top_matches_in_tiles, k + 1, min_shared), schema
        )

    home_matches = materialize(
        search_tiles(probes.selectExpr("*", "home AS tile", "0D AS floor"))
    )
    lower_bounds = home_matches.groupBy(col("probe").alias("item")).agg(
        expr(f"IF(count(*) > {k}, min(likeness), 0) AS floor")
    )
    expanded_probes = probes.join(lower_bounds, "item").withColumn(
        "tile", explode(_candidate_tiles(representatives))
    )
    all_matches = home_matches.union(
        search_tiles(expanded_probes.filter("tile <> home"))
    )
    top_matches = top_per_group(
        all_matches, ["probe"], [desc("likeness"), "neighbour"], k + 1, "rank"
    )
    candidates = top_matches.join(
        probes.selectExpr("item AS probe", "size", "mask"), "probe"
    )
    return (
        skew_join(items, candidates, ["size", "mask"])
        .filter("item <> neighbour")
        .select("item", "neighbour")
    )


def _candidate_tiles(representatives: DataFrame) -> Column:
    """Return the tiles whose set sizes allow a similarity of ``floor``, given a probe's ``size`` and ``wide`` count."""

    def to_size_class(size: Column) -> Column:
        clamped_size = least(greatest(size, lit(1)), lit(_MAX_SET_SIZE))
        return (log2(clamped_size) * _SIZE_CLASSES_PER_DOUBLING).cast("int")

    ranges_df = representatives.groupBy(to_size_class(col("size"))).agg(
        F.min("tile"), F.max("tile")
    )
    ranges = sorted(ranges_df.collect()) or [(0, 0, 0)]
    nonempty_classes = [row[0] for row in ranges]
    tile_bounds = [*(row[1] for row in ranges), ranges[-1][2]]
    size_classes = range(int(math.log2(_MAX_SET_SIZE)) * _SIZE_CLASSES_PER_DOUBLING + 2)
    first_tile = from_json(
        lit(
            json.dumps(
                [tile_bounds[bisect_left(nonempty_classes, i)] for i in size_classes]
            )
        ),
        "array<bigint>",
    )
    min_size = expr("size * floor - 1")
    max_size = expr(
        f"coalesce(try_divide(wide, floor) - size + wide + 1, {_MAX_SET_SIZE})"
    )
    return sequence(
        first_tile[to_size_class(min_size)], first_tile[to_size_class(max_size) + 1]
    )


def _find_top_matches_in_tiles(
    count: int, min_shared: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``count`` matches per tile with similarity >= ``floor``, breaking ties by position."""

    def extract_mask_words(sets: pa.StructArray) -> np.ndarray:
        return (
            sets.field("mask")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(sets), -1)
            .T.copy()
        )

    for batch in batches:
        for probes, candidates in (
            (left.values, right.values)
            for left, right in zip(batch["probes"], batch["members"])
        ):
            overlap = np.zeros((len(probes), len(candidates)), np.int32)
            for probe_words, candidate_words in zip(
                extract_mask_words(probes), extract_mask_words(candidates)
            ):
                overlap += np.bitwise_count(probe_words[:, None] & candidate_words)
            union_size = (
                probes.field("size").to_numpy()[:, None]
                + candidates.field("size").to_numpy()
                - overlap
            )
            similarity = np.where(overlap >= min_shared, overlap / union_size, -1)

            kth_best = np.partition(
                similarity, kth := max(len(candidates) - count, 0), axis=1
            )[:, kth]
            threshold = np.maximum(kth_best, probes.field("floor").to_numpy())[:, None]
            is_above = similarity > threshold
            is_tied = similarity == threshold
            rows, cols = np.nonzero(
                is_above
                | is_tied
                & (is_tied.cumsum(axis=1) + is_above.sum(axis=1)[:, None] <= count)
            )
            matches = [
                probes.field("item").take(rows),
                candidates.field("item").take(cols),
                similarity[rows, cols],
            ]
            yield pa.record_batch(matches, ["probe", "neighbour", "likeness"])
