"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.texts import documents, generate_prose
from tunehouse.llm import queries
from tunehouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    originals = [generate_prose(rng, 300) for _ in range(4)]
    near_duplicates = [
        f"{rng.choice(originals)} {generate_prose(rng, rng.randrange(25))}"
        for _ in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "one",
        "É b",
        "é b",
        "a\x0bb\x0cc\rd e",
        "a\x1fb\xa0c",
        "a b c d a b c d",
        generate_prose(rng, 20_000),
    ]
    texts = [*near_duplicates, *originals, *edge_cases]
    hashes = dict(enumerate(map(plain_fingerprint, texts)))
    groups = find_connected_components(
        hashes,
        (
            (a, b)
            for a in hashes
            for b in hashes
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ),
    )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (key, f"{hashes[key]:016x}", groups[key]) for key in hashes
    ]


@pytest.mark.parametrize("radius, lane_size", [(4, 10_000), (4, 100), (9, 3)])
def test_tiles_and_lanes_preserve_connected_components(spark, radius, lane_size):
    rng = random.Random(radius)
    hashes = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(50))]
    for _ in range(600):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    hashes = {value - (value >> 63 << 64) for value in hashes}
    df = spark.createDataFrame([(value,) for value in hashes], "fingerprint long")
    edges = find_spanning_edges(
        df, len(hashes), radius, tile_size=16, lane_size=lane_size
    ).collect()
    all_edges = (
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    )
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, all_edges
    )


def test_keeps_one_row_per_group_with_null_ids_duplicates_and_column_name_collisions(
    spark,
):
    first, second, third = (
        generate_prose(random.Random(seed), 60) for seed in range(3)
    )
    rows = [
        (5, first),
        (3, first),
        (3, first),
        (None, first),
        (3, second),
        (None, third),
        (8, None),
        (9, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit("mine") for name in ("fingerprint", "id", "doc")}
    )
    expected = [(3, first), (3, second), (None, third), (8, None)]
    actual = map(tuple, drop_near_duplicates(docs).collect())
    assert sorted(actual, key=str) == sorted(
        ((*row, "mine", "mine", "mine") for row in expected), key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
