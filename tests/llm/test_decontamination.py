"""Tests for benchmark decontamination, validated against dense linear algebra and a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import documents, generate_prose
from tunehouse.llm import queries
from tunehouse.llm.decontamination import (
    MatchCriteria,
    LcsPattern,
    drop_contaminated,
    find_contamination,
)
from tunehouse.llm.latent import TERM_DTYPE, fit_latent_space, compute_idf
from tunehouse.llm.words import split_words

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row = row.copy()
        for i, other_term in enumerate(second, 1):
            row[i] = (
                prev_row[i - 1] + 1
                if term == other_term
                else max(prev_row[i], row[i - 1])
            )
    assert LcsPattern(first).common_with(second) == row[-1]


def test_split_words_handles_unicode_and_hashes_whole_words():
    words = split_words(
        pa.array(["«Été» — l’ÉTÉ, 2x", None, "", "a" * 30 + "b " + "a" * 31, "a" * 31])
    )
    assert words.strings().to_pylist()[:4] == [
        "été",
        "l",
        "été",
        "2x",
    ] and words.offsets.tolist() == [0, 4, 4, 4, 6, 7]
    assert pa.array(words.hashes()).dictionary_encode().indices.to_pylist() == [
        0,
        1,
        0,
        2,
        3,
        4,
        4,
    ]


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    passages = [
        (1 + 10 * (i % 3) + rng.integers(10, size=32)).astype(TERM_DTYPE)
        for i in range(90)
    ]
    corpus = spark.createDataFrame(
        [(terms.tobytes(),) for terms in passages], "terms binary"
    ).repartition(10)
    items = [np.arange(1, 11, dtype=TERM_DTYPE) + 10 * topic for topic in range(3)]
    idf, num_passages = compute_idf(corpus)
    space, _ = fit_latent_space(corpus, idf, num_passages, items, rank=3, passes=6)

    counts = np.array(
        [
            np.bincount([*{*terms[:16]}, *{*terms[16:]}], minlength=31)[1:]
            for terms in passages + items
        ]
    )
    assert num_passages == 90 and np.allclose(
        idf[1:31], 1 + np.log(91 / (1 + (counts[:90] > 0).sum(axis=0)))
    )
    tfidf = (
        counts * idf[1:31] / np.linalg.norm(counts * idf[1:31], axis=1, keepdims=True)
    )
    exact_basis = np.linalg.svd(tfidf / np.sqrt([90] * 90 + [3] * 3)[:, None])[2][:3]
    assert np.allclose(
        np.linalg.svd(exact_basis @ (space.basis[1:] / idf[1:31, None]))[1],
        1,
        atol=1e-4,
    )


def test_flags_only_copies_and_paraphrases_with_matching_answer(spark):
    rng = random.Random(0)
    items = [
        (i, generate_prose(rng, rng.randint(20, 60)), f"answer number {i}")
        for i in range(30)
    ]
    items += [
        (30, generate_prose(rng, 400), None),
        (31, "too short", None),
        (32, None, None),
        items[0],
        (None, items[1][1], ""),
    ]

    def paraphrase(text):
        return " ".join(
            "other" if i % 3 == 0 else word for i, word in enumerate(text.split())
        )

    expected = {
        items[0][1]: [0],
        items[1][1].upper().replace(" ", ",\n"): [None, 1],
        f"{items[2][1]} {generate_prose(rng, 100_000)} {items[3][1]}": [2, 3],
        f"{paraphrase(items[4][1])} So: answer number 4": [4],
        f"{paraphrase(items[5][1])} So: answer number 6": [],
        " ".join(sorted(items[7][1].split())): [],
        items[30][1]: [30],
        "too short answer number 8": [],
    }
    docs = documents(
        spark,
        [
            f"{generate_prose(rng, rng.randrange(50))} {text} {generate_prose(rng, 40)}"
            for text in expected
        ],
    )
    result_df = find_contamination(
        docs,
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        MatchCriteria(queries_per_block=25),
        answer_col="answer",
    )
    assert [
        row[0]
        for row in result_df.orderBy("doc_id").select("matches.item_id").collect()
    ] == list(expected.values())


def test_handles_nulls_duplicates_conflicting_columns_and_empty_inputs(spark):
    item_text = generate_prose(random.Random(1), 30)
    clean_text = generate_prose(random.Random(2), 30)
    benchmark = spark.createDataFrame([(1, item_text, None)], BENCHMARK_SCHEMA)
    rows = [
        (1, item_text),
        (1, item_text),
        (None, item_text),
        (1, clean_text),
        (1, clean_text),
        (None, None),
        (2, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"matches": lit(0), "doc": lit(0)}
    )
    actual = map(tuple, drop_contaminated(docs, benchmark).collect())
    assert sorted(actual, key=str) == sorted(
        ((*row, 0, 0) for row in rows[3:]), key=str
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_recall_against_brute_force_search(spark, data_dirs):
    def load_normalized_texts(table):
        rows = queries.read_table(spark, data_dirs["large"], table).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row.text.lower()), ""])
            for row in rows
        }

    items = load_normalized_texts("benchmark")
    texts = load_normalized_texts("documents")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item_text in items.items()
        if item_text in text
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, data_dirs["large"])
        .filter("contaminated")
        .collect()
    )
    actual = {
        (row.doc_id, match.item_id)
        for row in contaminated_rows
        for match in row.matches
    }
    assert expected and expected <= actual and len(actual) <= 1.05 * len(expected), (
        len(expected),
        len(actual),
    )
