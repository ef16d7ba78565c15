"""Tests for the corpus pipeline on a small corpus with one case per stage. The toxic examples are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.texts import generate_prose
from tunehouse.llm.segmentation import decode, load_vocabulary
from tunehouse.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "fingerprint",
    "kept_text",
    "matches",
    "ids",
    "doc",
)


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(documents, labels, benchmark):
        docs = spark.createDataFrame(documents, DOCUMENTS_SCHEMA).withColumn(
            "n_chars", length("text").cast("long")
        )
        tables = {
            "documents": docs.withColumns(
                {name: lit("mine") for name in CONFLICTING_COLUMNS}
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
        }
        for name, df in tables.items():
            df.repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_content(spark, write_tables):
    rng = random.Random(0)
    passage = generate_prose(rng, 70)
    item_text = generate_prose(rng, 25)
    original = generate_prose(rng, 3000)
    toxic_texts = {
        doc_id: f"{generate_prose(rng, 20)} nincompoop {generate_prose(rng, 20)}"
        for doc_id in range(100, 120)
    }
    clean_texts = {doc_id: generate_prose(rng, 50) for doc_id in range(60)} | {
        60: generate_prose(rng, 60_000),
        61: original,
        62: None,
        None: "no id",
    }
    cases = {
        70: original.upper(),
        71: f"{original} more",
        72: "",
        80: f"A{passage}1",
        81: f"B{passage}2",
        90: f"So {item_text}",
    }
    cases |= {
        80: cases[80] + generate_prose(rng, 200),
        81: cases[81] + generate_prose(rng, 200),
        82: passage,
    }
    texts = toxic_texts | clean_texts | cases
    documents = [
        (doc_id, text, None) for doc_id, text in [*texts.items(), (0, clean_texts[0])]
    ]
    data_dir = write_tables(
        documents,
        [(doc_id, int(doc_id in toxic_texts)) for doc_id in [*toxic_texts, *range(60)]],
        [(0, item_text)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [toxic_texts, {70, 71, 72}, {82}, {90}]
    ):
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_df.dtypes and {
            row.doc_id for row in docs.select("doc_id").collect()
        } == set(texts)

    texts = {
        doc_id: text and text.replace(passage, "") for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, text, None, text and len(text), *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in texts.items()
    ]
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected, key=str)
    decoded_df = encode(spark, docs, data_dir).select(
        "doc_id", decode(col("ids"), load_vocabulary(spark))
    )
    assert set(map(tuple, decoded_df.collect())) == {
        (doc_id, text or "") for doc_id, text in texts.items()
    }


def test_empty_input_returns_empty_result(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).collect() == []
