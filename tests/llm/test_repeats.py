"""Tests for repeated substring removal, validated against a brute-force sliding-window count."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import documents, generate_prose
from tunehouse.llm import bwt, queries
from tunehouse.llm.arrays import to_utf8_bytes
from tunehouse.llm.repeats import remove_repeated_substrings

STRINGS = st.tuples(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=14).map(bytes), st.integers(0, 2)
)


def find_spans_brute_force(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    spans_per_text = []
    for data in encoded:
        spans = []
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + window))
        spans_per_text.append(spans)
    return spans_per_text


def bytes_outside(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def assert_matches_reference(spark, texts, window, **options):
    rows = (
        remove_repeated_substrings(documents(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    expected = find_spans_brute_force(texts, window)
    assert [list(map(tuple, row.removed_spans)) for row in rows] == expected
    assert [row.kept_bytes for row in rows] == list(map(bytes_outside, texts, expected))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, strings = [], []
    for shard in shards:
        symbols, order = bwt.compute_bwt(
            *to_utf8_bytes(pa.array([data for data, _ in shard], pa.binary()))
        )
        transforms.append(symbols)
        strings += [shard[i] for i in order]
    merged = bwt.merge(
        transforms, np.array([group_id for _, group_id in strings]), depth
    )

    def get_suffix_key(data, group_id, length):
        return group_id, data[len(data) - length :][:depth]

    suffix_keys = [
        get_suffix_key(*strings[string_index], length)
        for string_index, length in zip(merged.string, merged.length)
    ]
    assert suffix_keys == sorted(
        get_suffix_key(*string, length)
        for string in strings
        for length in range(len(string[0]) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0])
        for a, b in zip(suffix_keys, suffix_keys[1:])
    ]
    assert merged.common_prefix.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("max_variants", [2, 250])
def test_removes_repeated_passages_of_varying_length_and_overlap(spark, max_variants):
    rng = random.Random(1)
    source = generate_prose(rng, 600).replace("a", "ä")

    def generate_text_with_excerpt():
        start = rng.randrange(2000)
        return (
            generate_prose(rng, rng.randrange(40))
            + source[start : start + rng.randint(150, 450)]
            + generate_prose(rng, 20)
        )

    line = generate_prose(rng, 12) + "\n"
    periodic_texts = [
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "z" * 5000,
        generate_prose(rng, 30) + line * 9 + generate_prose(rng, 30),
    ]
    boundary_cases = [
        delimiter + generate_prose(random.Random(n), 99)[:n] + delimiter
        for n in (199, 200, 201)
        for delimiter in "<>"
    ]
    long_text = generate_prose(rng, 200_000) + source[-300:]
    texts = [
        *(generate_text_with_excerpt() for _ in range(25)),
        *periodic_texts,
        *boundary_cases,
        long_text,
        source[-250:],
        None,
        "",
        "x",
        "x",
    ]
    assert_matches_reference(spark, texts, 200, max_variants=max_variants)


@pytest.mark.parametrize("window", [8, 13, 50])
def test_removes_dense_repeats_in_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [window // 5, 1], k=rng.randrange(150)))
        for _ in range(40)
    ]
    assert_matches_reference(spark, texts, window)


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    passage = generate_prose(random.Random(2), 60)
    rows = (
        remove_repeated_substrings(documents(spark, [f"a{passage}é1", f"b{passage}è2"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"a\xa91", "a1"),
        (b"b\xa82", "b2"),
    ]


def test_drops_only_partial_characters_at_span_boundaries(spark):
    rng = random.Random(3)
    # Maps character pairs sharing leading bytes, trailing bytes, both or neither to how many of four copies stay intact.
    pairs = {"éè": 3, "€₭": 3, "😀😁": 3, "é©": 3, "€ガ": 3, "😀🐀": 2, "\ufffdx": 4}
    texts = [
        char * 2 + passage + char * 2
        for pair in pairs
        if (passage := generate_prose(rng, 60))
        for char in pair
    ]
    rows = (
        remove_repeated_substrings(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in rows] == [
        char * num_intact for pair, num_intact in pairs.items() for char in pair
    ]


def test_handles_null_and_duplicate_ids_duplicate_rows_and_conflicting_columns(spark):
    first, second, third = (
        generate_prose(random.Random(seed), 60) for seed in range(3)
    )
    rows = [(1, first), (1, first), (1, second), (None, third), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit("mine") for name in ("doc", "n_bytes", "removed_spans", "kept_text")}
    )
    actual = (
        remove_repeated_substrings(docs)
        .select("doc_id", "kept_text", "doc", "n_bytes")
        .collect()
    )
    expected = [(1, ""), (1, ""), (1, second), (None, third), (None, None)]
    assert Counter(map(tuple, actual)) == Counter(
        (*row, "mine", "mine") for row in expected
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_counts_and_digests_match_brute_force(spark, data_dirs):
    doc_ids, texts = zip(
        *queries.read_table(spark, data_dirs["small"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = set()
    for doc_id, text, spans in zip(doc_ids, texts, find_spans_brute_force(texts, 200)):
        num_bytes = len(text.encode())
        kept_bytes = bytes_outside(text, spans)
        expected.add(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert {
        row[:5]
        for row in queries.repeated_passages(spark, data_dirs["small"]).collect()
    } == expected
