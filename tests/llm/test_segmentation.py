"""Tests for SentencePiece segmentation sampling, validated against exhaustive enumeration and the library's decoder."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import documents, generate_prose
from tunehouse.llm import queries
from tunehouse.llm.segmentation import (
    DEFAULT_MODEL,
    decode,
    load_vocabulary,
    sample_segmentations,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tline\r\n\0",
    "é è ß 梦想 🙂 \U00020000",
    "a▁b",
    "<s></s><unk>",
    "7" * 999,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def enumerate_segmentations(text, processor, vocabulary, alpha) -> dict[tuple, float]:
    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in segment(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, vocabulary, processor
):
    expected = enumerate_segmentations("a cat, on", processor, vocabulary, 0.5)
    rows = sample_segmentations(
        documents(spark, ["a cat, on"]), vocabulary, samples=len(expected) + 5
    ).collect()
    assert [row.sample for row in rows] == list(range(len(expected)))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(
    spark, vocabulary, processor
):
    probs = enumerate_segmentations("to be", processor, vocabulary, 0.1)
    num_docs = 20_000
    docs = spark.range(num_docs).selectExpr("id AS doc_id", "'to be' AS text")
    frequencies = Counter()
    weights = defaultdict(float)
    for row in (
        sample_segmentations(docs, vocabulary, samples=3, alpha=0.1)
        .toArrow()
        .to_pylist()
    ):
        frequencies[row["sample"], tuple(row["ids"])] += 1 / num_docs
        weights[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_docs
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        assert (
            frequencies[0, ids],
            frequencies[1, ids],
            weights[ids],
        ) == pytest.approx((prob, second_draw_prob, prob), abs=0.012)


def test_samples_are_distinct_and_round_trip(spark, vocabulary, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(0), 250_000),
        "été" * 400_000,
        None,
    ]
    samples = sample_segmentations(documents(spark, texts), vocabulary, samples=3)
    rows = (
        samples.withColumn("decoded", decode(col("ids"), vocabulary))
        .toArrow()
        .to_pylist()
    )
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["round_trips"] and row["decoded"] == text == processor.decode(
            row["ids"]
        )
        assert (
            np.isfinite([row["log_prob"], row["log_inclusion"]]).all()
            and row["log_inclusion"] <= 0
        )
    assert len({(row["doc_id"], tuple(row["ids"])) for row in rows}) == len(rows)
    counts = Counter(row["doc_id"] for row in rows)
    assert [counts[doc_id] for doc_id in range(len(texts))] == [
        1,
        2,
        3,
        3,
        3,
        2,
        3,
        1,
        3,
        3,
        1,
    ]


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning(spark, vocabulary):
    text = generate_prose(random.Random(1), 80)
    docs = spark.createDataFrame(
        [(doc_id, text, 0) for doc_id in (1, 2, 2, None)],
        "doc_id long, text string, ids int",
    )

    def count_encodings(df, **options):
        return Counter(
            (row.doc_id, tuple(row.ids), *row[3:])
            for row in sample_segmentations(df, vocabulary, **options).collect()
        )

    baseline = count_encodings(docs.coalesce(1))
    assert baseline == count_encodings(docs.repartition(4))
    assert (
        sorted(baseline.values()) == [1, 1, 1, 1, 2, 2]
        and len({row[1] for row in baseline}) == 6
    )
    assert not baseline.keys() & count_encodings(docs, seed=1).keys()


def test_decode_skips_special_null_and_out_of_range_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    ids_df = spark.createDataFrame(
        [([1, word_id, None, -5, 99_999, 2],), ([invalid_byte_id],), ([],), (None,)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(decode(col("ids"), vocabulary)).collect()
    ] == ["word", "\ufffd", "", None]


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []


def test_query_returns_two_distinct_encodings_per_document(spark, data_dirs, processor):
    texts = dict(
        queries.read_table(spark, data_dirs["small"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    encodings = {
        (row.doc_id, tuple(row.ids))
        for row in queries.sampled_segmentations(spark, data_dirs["small"]).collect()
    }
    assert len(encodings) == 2 * len(texts) and all(
        processor.decode(list(ids)) == texts[doc_id] for doc_id, ids in encodings
    )
