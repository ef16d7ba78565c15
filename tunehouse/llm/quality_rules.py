"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failed rule.

Each rule's cost and rejection rate are measured on a sample, and rules run in descending order of
rejections per unit time. The order affects performance only, never which documents are kept.
All rules are row-level expressions, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tunehouse.functions.columns import with_pushdown_barrier, let
from tunehouse.llm.documents import make_temp_column_name

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
# The most frequent function words of English, German, Spanish and French.
_FUNCTION_WORDS = """
    the be to of and that have with in is a
    der die und das den von zu mit ist nicht
    de la que el en y los del se las
    le et les des un une du est dans pour
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A named condition for rejecting a document."""

    name: str
    rejects: Callable[[Column, Column], Column]
    """Predicate on the text (never null) and its array of words. A null result counts as a pass."""


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and cost, measured on a sample."""

    rule: QualityRule
    rejected: float
    """Fraction of documents rejected, smoothed so that it is never zero."""
    nanoseconds: float
    """Median evaluation time per word."""


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return length(concat_ws("", words))


def symbols(text: Column) -> Column:
    """Count the characters typical of markup and spam."""
    return regexp_count(text, lit("[#*$%&|<>]"))


def lines(text: Column) -> Column:
    """Split text into non-blank lines."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def count_repeated_words(words: Column, n: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting numbers is much cheaper than sorting strings, so n-grams are first matched on a hash,
    packed into a long with their position. Only the few with matching hashes are compared as strings.
    """

    def pack_ngram(pos: Column) -> Column:
        return (
            shiftleft(xxhash64(*[words[pos + offset] for offset in range(n)]), 31) + pos
        )

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, n)).alias("run"), pos.alias("at")
        )

    packed = transform(sequence(lit(0), size(words) - n), pack_ngram)
    candidates = _filter_duplicates_by_key(packed, lambda value: shiftright(value, 31))
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram.run
    )
    covered_positions = flatten(
        transform(duplicates, lambda ngram: sequence(ngram.at, ngram.at + n - 1))
    )
    return when(size(words) > n, size(array_distinct(covered_positions))).otherwise(0)


def _make_word_ratio_check(
    pattern: str, max_ratio: float
) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern)) > max_ratio * size(
        words
    )


def _line_fraction_exceeds(
    pattern: str, max_fraction: float
) -> Callable[[Column, Column], Column]:
    def exceeds_threshold(all_lines: Column) -> Column:
        return size(
            F.filter(all_lines, lambda line: line.rlike(pattern))
        ) > max_fraction * size(all_lines)

    return lambda text, words: let(lines(text), exceeds_threshold)


# Most thresholds come from Rae et al., "Scaling language models" (2021), appendix A.
RULES = (
    QualityRule("too_long", lambda text, words: size(words) > 100_000),
    QualityRule(
        "word_length",
        lambda text, words: ~try_divide(word_chars(words), size(words)).between(3, 10),
    ),
    QualityRule("symbols", lambda text, words: symbols(text) > 0.1 * size(words)),
    QualityRule(
        "duplicate_lines",
        lambda text, words: let(
            lines(text), lambda arr: count_duplicates(arr) > 0.3 * size(arr)
        ),
    ),
    QualityRule("bullet_lines", _line_fraction_exceeds(r"^\s*[-*•‣◦]", 0.9)),
    QualityRule(
        "ellipsis_lines", _line_fraction_exceeds(r"(?s)^.*+(?<=\.\.\.\s?|…\s?)", 0.3)
    ),
    QualityRule(
        "words_without_letters", _make_word_ratio_check(r"\s[^\s\p{L}]++(?!\S)", 0.2)
    ),
    QualityRule(
        "shouting", _make_word_ratio_check(r"\s\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)", 0.3)
    ),
    QualityRule(
        "no_function_words",
        lambda text, words: size(array_intersect(words, lit(_FUNCTION_WORDS))) < 2,
    ),
)


def rank_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_col: str = "text",
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Rank rules by descending rejection rate per unit cost, measured on about ``sample_rows`` random documents.

    Each rule is timed with the executor's JVM clock on every sampled document that passes the base
    rules. Ties preserve the input order; on an empty sample, all rules tie.
    """
    if not rules:
        return []
    sample_df = docs.select(docs[text_col].alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    text, words = col("text"), col("words")
    eligible_df = sample_df.withColumn(
        "words", with_pushdown_barrier(_extract_words(text))
    ).filter(~_fails_base_rules(size(words), count_repeated_words(words)))

    def profile_rule(rule: QualityRule) -> Column:
        def evaluate_timed(start_ns: Column) -> Column:
            return struct(
                rule.rejects(text, words).alias("rejects"),
                ((_nano_time() - start_ns) / size(words)).alias("time"),
            )

        return let(_nano_time(), evaluate_timed)

    profile_df = eligible_df.select(
        *[profile_rule(rule).alias(f"rule{i}") for i, rule in enumerate(rules)]
    )
    agg_exprs = [
        f"struct((count_if({name}.rejects) + 0.5D) / (count(*) + 1),"
        f" greatest(approx_percentile({name}.time, 0.5), 1e-3))"
        for name in profile_df.columns
    ]
    estimates = [
        RuleEstimate(rule, *stats)
        for rule, stats in zip(rules, profile_df.selectExpr(*agg_exprs).first())
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejected / estimate.nanoseconds
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and rule results to each row, overwriting input columns with the same names.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts over the whole text;
    - ``base_failed``: true if the text has fewer than 50 words, or over half of them are in repeated trigrams;
    - ``rejected_by``: ``base``, else the first failed rule in ``rules``, else null. Later rules are not evaluated;
    - ``kept``: true if no rule rejects the document.

    Null and empty texts have no words and fail the base rules. Duplicate rows get the same result.
    """
    temp_cols = [make_temp_column_name() for _ in range(2)]
    text, words = map(col, temp_cols)
    tokenized_df = docs.withColumn(
        temp_cols[0], coalesce(docs[text_col], lit(""))
    ).withColumn(temp_cols[1], with_pushdown_barrier(_extract_words(text)))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars(words),
        "n_symbols": symbols(text),
        "n_dup_lines": count_duplicates(lines(text)),
        "n_repeat_words": count_repeated_words(words),
    }
    cascade = [
        when(col("base_failed"), "base"),
        *[when(rule.rejects(text, words), rule.name) for rule in rules],
    ]
    return (
        tokenized_df.withColumns(
            {name: metric.cast("long") for name, metric in metrics.items()}
        )
        .withColumn(
            "base_failed", _fails_base_rules(col("n_words"), col("n_repeat_words"))
        )
        .withColumn("rejected_by", with_pushdown_barrier(coalesce(*cascade)))
        .withColumn("kept", isnull("rejected_by"))
        .drop(*temp_cols)
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Run :func:`apply_rules` with the rules ordered by :func:`rank_rules`.

    If a document would fail several rules, ``rejected_by`` may differ between runs.
    """
    return apply_rules(
        docs,
        [estimate.rule for estimate in rank_rules(docs, rules, text_col)],
        text_col,
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words.cast("long") > MAX_REPEATED_PERCENT * n_words.cast("long")
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the array elements whose key occurs more than once. The key must be their primary sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), keep_duplicates)


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
