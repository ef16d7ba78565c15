"""Tests for quality filtering: metric parity with SQL, a synthetic violation per rule, ordering and short-circuiting."""

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    crc32,
    lit,
    raise_error,
    sequence,
    sha2,
    size,
    transform,
)

from tests.llm.texts import documents, generate_prose
from tests.support.compare import assert_same_rows
from tunehouse.definitions import build_sql_statement
from tunehouse.llm import queries
from tunehouse.llm.quality_rules import (
    RULES,
    QualityRule,
    apply_rules,
    evaluate_quality,
    rank_rules,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_sql_reference_on_typical_and_edge_case_texts(spark, data_dirs):
    edge_case_texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\n\n\nx\nx \n",
        "🙂\x0b<é>\x1f#",
        generate_prose(random.Random(0), 150_000),
    ]
    source_df = queries.read_table(spark, data_dirs["medium"], "documents").select(
        "doc_id", "text"
    )
    docs = source_df.union(
        documents(spark, edge_case_texts).withColumn("doc_id", -1 - col("doc_id"))
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        assert_same_rows(
            evaluate_quality(docs).select(*METRIC_COLUMNS),
            conn.sql(build_sql_statement("text_measures")).fetchall(),
        )


def test_each_rule_rejects_violating_document(spark):
    rng = random.Random(1)
    lines = [generate_prose(rng, 12) for _ in range(12)]
    clean_text = "\n".join(lines)
    texts_by_rule = {
        None: clean_text,
        "base": lines[0],
        "too_long": generate_prose(rng, 100_001),
        "word_length": f"{clean_text} {'x' * 2000}",
        "symbols": clean_text + "#" * 20,
        "duplicate_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"•{line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
        "words_without_letters": f"{clean_text} {' '.join(map(str, range(1000, 1060)))}",
        "shouting": f"the and {clean_text.upper()}",
        "no_function_words": " ".join(
            word for word in generate_prose(rng, 300).split() if len(word) > 4
        ),
    }
    result_df = (
        apply_rules(documents(spark, texts_by_rule.values()), RULES)
        .orderBy("doc_id")
        .select("rejected_by", "kept")
    )
    assert list(map(tuple, result_df.collect())) == [
        (name, name is None) for name in texts_by_rule
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(text, words):
        digests = transform(
            sequence(lit(0), lit(500)),
            lambda i: sha2(concat(text, i.cast("string")), 512),
        )
        return crc32(array_max(digests)) % 2 == 0

    rules = [
        QualityRule("slow_half", slow_predicate),
        QualityRule("quick_never", lambda text, words: size(words) < 0),
        QualityRule("quick_half", lambda text, words: size(words) % 2 == 0),
    ]
    docs = documents(
        spark,
        [generate_prose(random.Random(seed), 60 + seed % 2) for seed in range(100)],
    )
    estimates = {estimate.rule.name: estimate for estimate in rank_rules(docs, rules)}
    assert next(iter(estimates)) == "quick_half"
    assert (
        estimates["quick_never"].rejected < 0.01
        and estimates["quick_half"].rejected == 0.5
    )
    assert estimates["slow_half"].nanoseconds > 5 * estimates["quick_half"].nanoseconds


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        QualityRule("everything", lambda text, words: size(words) > 0),
        QualityRule("fails", lambda text, words: raise_error(text).isNull()),
    ]
    result_df = apply_rules(
        documents(spark, [generate_prose(random.Random(2), 80), ""]), rules
    )
    assert [row.rejected_by for row in result_df.orderBy("doc_id").collect()] == [
        "everything",
        "base",
    ]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    text = generate_prose(random.Random(3), 80)
    docs = spark.createDataFrame(
        [(None, text), (None, text)], "doc_id long, text string"
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("words", "n_words", "kept", "base_failed")}
    )
    assert [
        (row.words, row.n_words, row.kept) for row in evaluate_quality(docs).collect()
    ] == [("mine", 80, True)] * 2
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_keeps_high_quality_documents_without_python_udfs_or_shuffle(spark, data_dirs):
    result_df = queries.quality_verdicts(spark, data_dirs["small"])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
        and plan.count("FileScan") == 1
    )
    docs, labels = (
        queries.read_table(spark, data_dirs["large"], name)
        for name in ("documents", "labels")
    )
    labelled_df = apply_rules(docs.join(labels, "doc_id").repartition(8), RULES).filter(
        "NOT base_failed"
    )
    counts = Counter(map(tuple, labelled_df.select("quality", "kept").collect()))
    assert (
        counts[1, True] > 50 * counts[1, False]
        and counts[0, False] > 3 * counts[0, True]
    ), counts
