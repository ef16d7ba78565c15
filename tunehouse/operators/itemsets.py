"""Frequent itemset mining that stays exact with any number of very large baskets.

Items are ranked by descending frequency, and each itemset is mined in the task for its rarest item,
from the basket prefixes preceding that item (Li et al., "PFP: parallel FP-growth for query
recommendation", 2008). Identical prefixes are aggregated before the shuffle. This limits skew, as
the most frequent items have the shortest prefixes and therefore the fewest distinct ones.

Each task works on flat arrays. Spark's built-in FP-growth builds a tree as deep as the largest
basket, so a single basket of a few thousand items can make it fail.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, explode, expr, sort_array

from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_rows
from tunehouse.storage.scratch import materialize

_ITEMSET_COUNT_TYPE = pa.struct({"ranks": pa.list_(pa.int32()), "baskets": pa.int64()})


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Find all itemsets of two or more items that meet both the ``min_baskets`` count and ``min_support`` fraction.

    Args:
        basket_items: Rows of non-null ``basket`` and ``item``; duplicates are ignored.

    Returns:
        The sorted ``items``, their count of ``baskets``, and that count as a fraction of all baskets (``support``).
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(round(total_baskets * min_support, 6)))

    # There are at most (mean basket size / min_support) frequent items, which bounds each filtered basket's size.
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    item_ranks = number_rows(
        frequent_items, "rank", order=[desc("count"), "item"]
    ).selectExpr("item", "int(rank) AS rank")
    baskets = (
        skew_join(basket_items, item_ranks, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    prefix_counts = (
        baskets.selectExpr("ranks", "posexplode(ranks) AS (at, rarest)")
        .filter("at > 0")
        .groupBy("rarest", expr("slice(ranks, 1, at) AS before"))
        .count()
    )

    def mine_group(group: pa.Table) -> pa.Table:
        prefixes = group["before"].combine_chunks()
        arrays = (
            prefixes.flatten().to_numpy(),
            prefixes.value_lengths().to_numpy(),
            group["count"].to_numpy(),
        )
        itemset_counts = list(
            _extend_itemset([group["rarest"][0].as_py()], *arrays, min_count)
        )
        return pa.Table.from_struct_array(pa.array(itemset_counts, _ITEMSET_COUNT_TYPE))

    itemsets = prefix_counts.groupBy("rarest").applyInArrow(
        mine_group, "ranks array<int>, baskets bigint"
    )
    grouped_items = skew_join(
        itemsets.withColumn("rank", explode("ranks")), item_ranks, "rank"
    ).groupBy("ranks", "baskets")
    return grouped_items.agg(sort_array(collect_list("item")).alias("items")).select(
        "items", "baskets", (col("baskets") / max(total_baskets, 1)).alias("support")
    )


def _extend_itemset(
    itemset: list[int],
    items: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    min_count: int,
) -> Iterator[tuple[list[int], int]]:
    """Yield each frequent superset of ``itemset`` and its support count, given the flattened basket prefixes."""
    basket_ids = np.repeat(np.arange(len(lengths)), lengths)
    support = np.bincount(items, counts[basket_ids])
    is_frequent = support[items] >= min_count
    items = items[is_frequent]
    basket_ids = basket_ids[is_frequent]
    basket_starts = np.searchsorted(basket_ids, basket_ids)
    item_order = np.argsort(items, kind="stable")
    for positions in (
        np.split(item_order, np.flatnonzero(np.diff(items[item_order])) + 1)
        if len(items)
        else ()
    ):
        item = int(items[positions[0]])
        prefix_lengths = positions - basket_starts[positions]
        yield [*itemset, item], int(support[item])
        if counts[basket_ids[positions[prefix_lengths > 0]]].sum() >= min_count:
            prefix_indices = np.repeat(
                positions - np.cumsum(prefix_lengths), prefix_lengths
            ) + np.arange(prefix_lengths.sum())
            yield from _extend_itemset(
                [*itemset, item],
                items[prefix_indices],
                prefix_lengths,
                counts[basket_ids[positions]],
                min_count,
            )
