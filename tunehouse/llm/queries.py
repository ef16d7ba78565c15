"""Queries that run each corpus operator with its production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, octet_length, size

from tunehouse.functions.columns import fingerprint
from tunehouse.llm.chat import rotate_perspectives
from tunehouse.llm.decontamination import find_contamination
from tunehouse.llm.html_text import extract_text
from tunehouse.llm.quality_rules import evaluate_quality
from tunehouse.llm.repeats import remove_repeated_substrings
from tunehouse.llm.segmentation import load_vocabulary, sample_segmentations
from tunehouse.llm.sharding import pack_shards
from tunehouse.llm.simhash import near_duplicate_groups
from tunehouse.llm.toxicity import score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, laid out in lines."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_sentence",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    matches_df = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return matches_df.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts together."""
    docs = read_table(spark, data_dir, "documents").fillna({"text": ""})
    sized_df = docs.select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        fingerprint(["text"]).alias("content"),
    )
    return pack_shards(sized_df, "content", "size", shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 200+ bytes, with a hash of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "removed_spans",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, verifying each with a round-trip decode."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark)
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into one training example per participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
