"""SimHash near-duplicate detection, with exact Hamming distance comparison between tiles.

Distinct fingerprints are bucketed by popcount (number of set bits), and each bucket is split into
tiles. Popcounts of matching fingerprints differ by at most the radius, so all other tile pairs are
pruned. The remaining pairs are compared exhaustively using XOR and popcount.

That alone would be quadratic in corpus size, so tiles are paired within bounded-size hash partitions
(*lanes*). Of ``radius + t`` bit blocks, two matching fingerprints agree on at least ``t``. Each
fingerprint is hashed to one lane per band (combination of ``t`` blocks), so every match shares a lane.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from tunehouse.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    map_texts,
    select_one_row_per_key,
)
from tunehouse.operators.graph import connected_components
from tunehouse.operators.joins import skew_join
from tunehouse.storage.scratch import Workspace

_SEED = 42
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_STRIP = 32
_BUCKET_KEY = ["lane", "ones"]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased, words are split on ASCII whitespace, and each shingle of ``shingle_words``
    words (or all words, if there are fewer) is hashed with XXH64. A bit is set if it is set in more than
    half of the hashes. Null texts and texts without words have a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(data or b"", shingle_words) for data in encoded],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "long", _BYTES_PER_BATCH)


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = 4,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``radius``.
    ``component_id`` is the group's smallest id, or null if all its ids are null. Texts without words are
    matched like any other, duplicate rows are preserved, and other columns are ignored.
    """
    hashed_df, representatives = _find_group_representatives(
        select_keyed_texts(docs, id_col, text_col), radius, shingle_words
    )
    grouped = skew_join(hashed_df, representatives, "fingerprint")
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 4,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    _, representatives = _find_group_representatives(
        select_keyed_texts(docs, id_col, text_col), radius, shingle_words
    )
    return select_one_row_per_key(
        docs, representatives.filter("leads").select("leader.*"), id_col, text_col
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int = 2048,
    lane_size: int = 32_768,
) -> DataFrame:
    """Return ``source``, ``target`` edges that span each near-duplicate group of distinct fingerprints.

    Each tile pair emits a spanning forest, so a dense group produces one row per member rather than per pair.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")
    num_lanes = max(1, math.ceil(num_fingerprints / lane_size))
    lane_exprs = [
        f"{band * num_lanes} + pmod(xxhash64(fingerprint & {mask}L), {num_lanes})"
        for band, mask in enumerate(_build_band_masks(num_lanes, radius))
    ]
    bucketed = fingerprints.selectExpr(
        "fingerprint",
        "bit_count(fingerprint) AS ones",
        f"explode(array({', '.join(lane_exprs)})) AS lane",
    )
    tile_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        skew_join(bucketed, tile_counts, _BUCKET_KEY)
        .groupBy(*_BUCKET_KEY, expr("pmod(xxhash64(ones, fingerprint), tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    bucket_probes = tiles.selectExpr(
        "*", f"explode(sequence(0, {radius})) AS step"
    ).withColumn("ones", expr("ones + step"))
    tile_probes = skew_join(bucket_probes, tile_counts, _BUCKET_KEY).selectExpr(
        *_BUCKET_KEY,
        "explode(sequence(IF(step = 0, tile, 0), tiles - 1)) AS tile",
        "members AS visitors",
    )
    tile_pairs = skew_join(tile_probes, tiles, [*_BUCKET_KEY, "tile"]).select(
        "visitors", "members"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius), "source long, target long"
    )


def _find_group_representatives(
    texts: DataFrame, radius: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and the group representative for each distinct fingerprint."""
    with Workspace(texts.sparkSession) as workspace:
        hashed_df = workspace.keep(
            texts.select(
                *DOC_KEY, "id", simhash(col("text"), shingle_words).alias("fingerprint")
            )
        )
        first_row = F.min(struct(isnull("id").alias("unnamed"), "id", *DOC_KEY)).alias(
            "first"
        )
        distinct_df, metrics = workspace.store_measured(
            hashed_df.groupBy("fingerprint").agg(first_row), total=F.count("*")
        )
        components = connected_components(
            find_spanning_edges(distinct_df, metrics["total"], radius)
        )
        labelled_df = skew_join(
            distinct_df,
            components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        members = workspace.store(
            labelled_df.withColumn("component", coalesce("component", "fingerprint"))
        )
        joined_df = skew_join(
            members,
            members.groupBy("component").agg(F.min("first").alias("leader")),
            "component",
        )
        return hashed_df, workspace.keep(
            joined_df.selectExpr("fingerprint", "leader", "first = leader AS leads")
        )


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _build_band_masks(num_lanes: int, radius: int) -> list[int]:
    """Return a bit mask per band, using the fewest blocks that can distinguish ``num_lanes`` lanes."""
    band_size = next(
        t for t in count() if 2 ** (64 * t // max(radius + t, 1)) >= num_lanes
    )
    num_blocks = radius + band_size
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks in band)
        for band in combinations(range(num_blocks), band_size)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["visitors"], batch["members"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            distances = np.empty((len(left), len(right)), np.uint8)
            for start in range(0, len(left), _ROWS_PER_STRIP):
                row_slice = slice(start, start + _ROWS_PER_STRIP)
                np.bitwise_count(
                    left[row_slice, None] ^ right, out=distances[row_slice]
                )
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            if len(rows):
                nodes = np.concatenate((left, right)).view(np.int64)
                roots = nodes[
                    _find_component_roots(len(nodes), rows, columns + len(left))
                ]
                yield pa.record_batch({"source": nodes, "target": roots}).filter(
                    nodes != roots
                )


def _find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small in-memory graph."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots
