"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tunehouse.llm.decontamination import drop_contaminated
from tunehouse.llm.queries import TOXICITY_THRESHOLD, is_held_out, read_table
from tunehouse.llm.repeats import remove_repeated_substrings
from tunehouse.llm.segmentation import load_vocabulary, sample_segmentations
from tunehouse.llm.simhash import drop_near_duplicates
from tunehouse.llm.toxicity import score_toxicity, train_toxicity
from tunehouse.storage.scratch import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled training split and drop the rows it flags.

    Null and empty texts are kept, and nothing is dropped if there are no training labels.
    Duplicate rows are kept or dropped together, and rows with a null id are scored normally.
    """
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, radius=4, shingle_words=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and update ``n_chars``.

    Rows whose entire text is removed are dropped, including every copy of a duplicate row. Null, empty
    and shorter texts are left unchanged, regardless of their id.
    """
    deduped_df = remove_repeated_substrings(_wrap_rows(docs), min_length=200).filter(
        "size(removed_spans) = 0 OR kept_text <> ''"
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(size("removed_spans") > 0, updated_row).otherwise(col("row"))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct token encodings for each row. A null or empty text yields one empty encoding."""
    return sample_segmentations(docs, load_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    An empty input table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            input_df, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(input_df)
        return workspace.keep(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
