"""Synthetic text for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be da de fa fe ga ge ha he ja je ka ke na ne pa pe va ve wa we ya ye za ze".split()
_COMMON_WORDS = "the of and to in is that it".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences that mix nonsense words with English stop words."""

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
