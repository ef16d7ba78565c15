"""Tests for the string kernel against its definition and for the toxicity classifier on unseen text.

The insults and their obfuscated variants are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import documents, generate_prose
from tunehouse.llm import queries
from tunehouse.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkKernel
from tunehouse.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["nincompoop", "dimwit", "scoundrel", "numbskull"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(first: str, second: str) -> float:
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2) * (
                c - a - 2 <= MAX_SKIPPED
            )
        return weights

    a = extract_features(first)
    b = extract_features(second)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    ) ** DEGREE


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(400)]
    docs = documents(
        spark,
        [
            *(
                f"{generate_prose(rng, 30)} {insult} {generate_prose(rng, 30)}"
                for insult in insults
            ),
            None,
            "",
        ],
    )
    edge_case_labels = [(0, 1), (1, None), (None, 1), (400, 0), (401, 0), (999, 1)]
    labels = spark.createDataFrame(
        [
            *((i, int(bool(insult))) for i, insult in enumerate(insults)),
            *edge_case_labels,
        ],
        LABELS_SCHEMA,
    )
    return train_toxicity(docs.union(docs.limit(5)).withColumn("toxic", lit(1)), labels)


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .select("score")
        .collect()
    ]


def test_kernel_matches_reference_and_whitening_reproduces_it_on_landmarks():
    landmarks = ["dimwit", "aaaa", "straße", "x"]
    words = ["dimwit", "dixmwit", "aaaaaa", "strasse", "x", "梦想", "tiwmid"]
    kernel = LandmarkKernel(landmarks)
    assert np.allclose(
        kernel.times(words, np.eye(4)),
        [[reference_kernel(a, b) for b in landmarks] for a in words],
    )
    features = kernel.times(landmarks, kernel.whitening())
    assert np.allclose(
        features @ features.T,
        [[reference_kernel(a, b) for b in landmarks] for a in landmarks],
    )


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(1)
    obfuscated = [
        "DIMWIT!",
        "d i m w i t",
        "d.i.m.w.i.t",
        "s*c*o*u*n*d*r*e*l",
        "numb\u200bskull",
        "nincoxmpoop",
        "scounddrel",
    ]
    scores = collect_scores(
        spark,
        model,
        [
            f"{generate_prose(rng, 20)} {word} {generate_prose(rng, 20)}"
            for word in [*obfuscated, *[""] * 50]
        ],
    )
    assert min(scores[: len(obfuscated)]) >= 0.5 > max(scores[len(obfuscated) :])


def test_detects_most_insults_with_one_letter_missing(spark, model):
    rng = random.Random(3)
    misspelled = [
        word[:i] + word[i + 1 :] for word in INSULTS for i in range(1, len(word))
    ]
    scores = collect_scores(
        spark,
        model,
        [
            f"{generate_prose(rng, 20)} {word} {generate_prose(rng, 20)}"
            for word in misspelled
        ],
    )
    assert np.mean(np.array(scores) >= 0.5) > 0.8


def test_appending_sentence_never_lowers_score(spark, model):
    sentences = [
        "Fine.",
        "You dimxwit!",
        "Bye.",
        "You dimxwit!",
        "You scoundrel!",
        "Fine.",
    ]
    scores = collect_scores(
        spark,
        model,
        [" ".join(sentences[:count]) for count in range(1, len(sentences) + 1)],
    )
    assert scores == sorted(scores)


def test_long_text_is_not_truncated_or_flagged_for_length(spark, model):
    long_text = generate_prose(random.Random(2), 200_000).replace(".", "")
    clean, toxic, one_word = collect_scores(
        spark, model, [long_text, f"{long_text} numbskull", "ka" * 50_000]
    )
    assert toxic >= 0.5 > max(clean, one_word)


def test_scoring_handles_nulls_empty_input_duplicates_and_column_name_collisions(
    spark, model
):
    rows = [
        (None, None),
        (1, ""),
        (2, "?!"),
        (3, "Fine. You dimwit! Bye."),
        (3, "Fine. You dimwit! Bye."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "score", lit("mine")
    )
    actual = score_toxicity(docs, model).collect()
    assert [(row.score >= 0.5, row.worst_sentence) for row in actual] == [
        (False, "")
    ] * 3 + [(True, "you dimwit")] * 2
    assert actual[0].score == actual[1].score == actual[2].score > 0
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    untrained = train_toxicity(
        documents(spark, ["you dimwit"]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert max(collect_scores(spark, untrained, ["you dimwit", None])) < 0.5


def test_held_out_f1_score_exceeds_threshold(spark, data_dirs):
    labels = queries.read_table(spark, data_dirs["large"], "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    counts = Counter(map(tuple, held_out.select("toxic", "predicted").collect()))
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + counts[0, 1] + counts[1, 0]) > 0.85
