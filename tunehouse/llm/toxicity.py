"""Toxicity classification using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their distinct words, approximated
with Nystroem landmarks. A sentence's margin is therefore a sum over its words, and each task caches
the kernel evaluation per word. Documents are scored by their most toxic sentence, so an insult has
the same effect regardless of document length, and adding a sentence never lowers the score.

Labelled rows may be single sentences or whole documents. Every sentence in a clean document is
clean, but a toxic document may have just one toxic sentence, so training alternates between selecting
each document's highest-scoring sentence and fitting to those (Andrews et al., "Support vector machines
for multiple-instance learning", 2002). These sentences often contain several insults, of which the SVM
would only need to learn one. The training set is therefore augmented with toxic examples made by adding
a single insult to a clean sentence, usually obfuscated by inserting or deleting a letter.
"""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tunehouse.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    to_utf8_bytes,
)
from tunehouse.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    with_struct_fields,
)
from tunehouse.llm.string_kernel import WINDOW, LandmarkKernel
from tunehouse.llm.words import split_words
from tunehouse.operators.joins import skew_join
from tunehouse.storage.scratch import Workspace

MAX_SENTENCE_WORDS = 32

_BYTES_PER_BATCH = 1 << 20
_MAX_CACHED_WORDS = 400_000
_COMMON_WORDS = 5000
_STEM_LETTERS = 5
# Words with at least this toxicity association score are treated as standalone insults.
_INSULT_ASSOCIATION_THRESHOLD = 5
# Some obfuscations resemble ordinary words, so calibration uses them only as a prior that enough labels outweigh.
_CALIBRATION_OBFUSCATIONS = 100
_MIN_SPELLED_LETTERS = 4
# Symbols inserted to obfuscate a word, plus invisible Unicode format characters.
_FILLER_PATTERN = r"[*_'`~^+=#\-\p{Cf}]+"
_PREDICTION_SCHEMA = "score double, margin double, worst_sentence string"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier that is small and picklable."""

    kernel: LandmarkKernel
    weights: np.ndarray
    """The weight of each landmark in the margin."""
    bias: float
    slope: float = 1.0
    intercept: float = 0.0
    """Together with ``slope``, maps a document's highest margin to the log-odds that it is toxic."""

    def judge(self, texts: pa.Array, cache: dict[str, float]) -> pa.StructArray:
        """Predict the toxicity of each text. ``cache`` stores per-word margin contributions across calls."""
        words, sentence_offsets, text_offsets = _tokenize_sentences(texts)
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        uncached_words = [word for word in vocabulary if word not in cache]
        cache.update(
            zip(
                uncached_words, self.kernel.times(uncached_words, self.weights).tolist()
            )
        )
        sentence_ids = np.repeat(
            np.arange(len(sentence_offsets) - 1), np.diff(sentence_offsets)
        )
        occurrences = np.sort(sentence_ids << 32 | words.indices.to_numpy())
        contributions = np.fromiter(map(cache.__getitem__, vocabulary), float)[
            occurrences & 0xFFFFFFFF
        ]
        sums = np.add.reduceat(
            contributions * mark_run_starts(occurrences), sentence_offsets[:-1]
        )

        # Texts without sentences map to an empty sentinel sentence at the last index.
        sentence_counts = np.diff(text_offsets)
        ranked = np.append(
            np.lexsort((-sums, np.repeat(np.arange(len(texts)), sentence_counts))),
            len(sums),
        )
        top_sentence_ids = ranked[np.where(sentence_counts > 0, text_offsets[:-1], -1)]
        margins = np.append(sums, 0)[top_sentence_ids] + self.bias
        lengths = np.append(np.diff(sentence_offsets), 0)[top_sentence_ids]
        tokens = words.take(
            concat_ranges(sentence_offsets[top_sentence_ids], lengths)
        ).cast(pa.string())
        predictions = {
            "score": _logistic(self.slope * margins + self.intercept),
            "margin": margins,
            "worst_sentence": pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens), " "
            ),
        }
        return pa.record_batch(predictions).to_struct_array()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 16_000,
    num_landmarks: int = 256,
    cost: float = 0.3,
    num_iterations: int = 2,
) -> ToxicityModel:
    """Train a model on the texts of at most ``max_examples`` labelled ids, sampled by id hash.

    Labels above 0 are toxic. Null labels and null ids are ignored. An id with multiple labels or
    texts uses the maximum of each. If either class has no words, the result is a constant model
    that gives every text the same score below 0.5. ``cost`` is the SVM penalty for margin
    violations (the C parameter).
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = (
        labels.select(
            labels[id_col].alias("id"),
            (labels[label_col].cast("double") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        docs[id_col].alias("id"), make_valid_utf8(docs[text_col]).alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            texts.join(broadcast(sampled_labels), "id")
            .groupBy("id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        model, insults = _build_seed_model(examples, num_landmarks)
        if not insults:
            return model
        clean_sentences: set[str] = set()
        for _ in range(num_iterations):
            top_sentences = examples.select(
                "toxic", _predict_toxicity(col("text"), model).worst_sentence
            ).collect()
            clean_sentences.update(
                sentence for is_toxic, sentence in top_sentences if not is_toxic
            )
            toxic_sentences = sorted(
                {sentence for is_toxic, sentence in top_sentences if is_toxic}
            )
            augmented = _augment_with_insults(
                sorted(clean_sentences), insults, len(toxic_sentences)
            )
            model = _fit_sentence_classifier(
                model.kernel, toxic_sentences + augmented, sorted(clean_sentences), cost
            )
        calibration_data = sorted(
            examples.select(
                "toxic", _predict_toxicity(col("text"), model).margin
            ).collect()
        )
    predictions = model.judge(pa.array(augmented[:_CALIBRATION_OBFUSCATIONS]), {})
    calibration_data += [
        (True, margin) for margin in predictions.field("margin").to_pylist()
    ]
    slope, intercept = _calibrate(*map(np.array, zip(*calibration_data)))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add toxicity predictions for each row's full text, replacing any input columns with the same names.

    - ``score``: estimated probability that the text is toxic, from 0 to 1;
    - ``margin``: SVM margin of the most toxic sentence;
    - ``worst_sentence``: the words of that sentence (the earliest in case of a tie).

    Null and empty texts are scored as an empty sentence. Rows are scored independently, without a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(
        docs, _predict_toxicity(make_valid_utf8(docs[text_col]), model)
    )


def _predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    cache: dict[str, float] = {}
    return map_texts(
        text,
        lambda texts: model.judge(texts, cache),
        _PREDICTION_SCHEMA,
        _BYTES_PER_BATCH,
    )


def _tokenize_sentences(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the words, sentence offsets into the words, and text offsets into the sentences.

    Spelled-out sequences such as "w.o.r.d" or "w o r d" are merged into one word.
    """
    words = split_words(pc.replace_substring_regex(texts, _FILLER_PATTERN, ""))
    tokens = words.strings()
    num_tokens = len(words.starts)
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    is_word_start = np.ones(num_tokens + 1, bool)
    is_word_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_word_start[words.offsets] = True
    run_lengths = np.diff(np.flatnonzero(is_word_start))
    is_word_start[:-1] |= np.repeat(run_lengths < _MIN_SPELLED_LETTERS, run_lengths)
    word_starts = np.flatnonzero(is_word_start)

    is_sentence_start = np.zeros(num_tokens + 1, bool)
    terminator_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == terminator for terminator in b".!?\n"])
    )
    is_sentence_start[np.searchsorted(words.starts, terminator_positions)] = (
        is_sentence_start[words.offsets]
    ) = True
    bounds = np.flatnonzero(is_sentence_start[word_starts])
    num_chunks = -(-np.diff(bounds) // MAX_SENTENCE_WORDS)
    bounds = np.append(
        np.repeat(bounds[:-1], num_chunks)
        + MAX_SENTENCE_WORDS * concat_ranges(0, num_chunks),
        bounds[-1],
    )

    token_bytes, offsets = to_utf8_bytes(tokens)
    merged_words = to_binary_array(token_bytes, offsets[word_starts]).view(
        pa.large_string()
    )
    return (
        merged_words.dictionary_encode(),
        bounds,
        np.searchsorted(word_starts[bounds], words.offsets),
    )


def _build_seed_model(
    examples: DataFrame, num_landmarks: int
) -> tuple[ToxicityModel, dict[str, float]]:
    """Build an initial model that scores the words most associated with toxicity as 1 and similar common words as 0.

    Both sets of words serve as landmarks. Also return the association scores of standalone
    insults, which are empty only if there is not enough data to train on.
    """
    occurrences = examples.select("toxic", "text").mapInArrow(
        _extract_word_occurrences, "word string, company long, clean long"
    )
    # Count distinct contexts so that duplicates of one toxic text do not inflate the association of all its words.
    counts = occurrences.groupBy("word").agg(
        count_distinct("company").alias("toxic"), F.sum("clean").alias("clean")
    )
    with Workspace(examples.sparkSession) as workspace:
        counts = workspace.store(counts.filter(length("word") <= WINDOW))
        top_toxic = (
            _compute_toxicity_associations(counts)
            .orderBy(desc("lean"), xxhash64("word"))
            .take(num_landmarks * 3 // 4)
        )
        top_clean = (
            counts.filter("clean > 0")
            .orderBy(desc("clean"), "word")
            .take(_COMMON_WORDS)
        )
    if not top_toxic or not top_clean:
        return ToxicityModel(LandmarkKernel(["none"]), np.zeros(1), -1.0), {}
    # Associations below this threshold are noise, which the SVM would overfit.
    min_association = min(1, top_toxic[0].lean / 3)
    targets = {row.word: 1.0 for row in top_toxic if row.lean >= min_association}
    negatives = [row for row in top_clean if row.word not in targets]
    similarity = LandmarkKernel(list(targets)).times(
        [row.word for row in negatives], np.ones(len(targets))
    )
    hard_negatives = np.argsort(
        -(similarity**2) * [row.clean for row in negatives], kind="stable"
    )[: num_landmarks // 4]
    targets |= {negatives[i].word: 0.0 for i in hard_negatives}
    kernel = LandmarkKernel(list(targets))
    whitening = kernel.whitening()
    insults = {
        row.word: row.lean
        for row in top_toxic
        if row.lean >= min(_INSULT_ASSOCIATION_THRESHOLD, top_toxic[0].lean / 2)
    }
    return (
        ToxicityModel(kernel, whitening @ whitening.T @ list(targets.values()), 0.0),
        insults,
    )


def _compute_toxicity_associations(counts: DataFrame) -> DataFrame:
    """Score each word's association with toxic texts, smoothing rare word forms with their stem's score."""
    counts = counts.withColumn("stem", left("word", lit(_STEM_LETTERS)))
    stems = (
        counts.groupBy("stem")
        .agg(expr("sum(toxic) / (sum(clean) + 4) AS stem_lean"))
        .filter("stem_lean >= 1")
    )
    joined_df = skew_join(counts.filter("toxic > 0"), stems, "stem", "left")
    return joined_df.selectExpr(
        "word", "(toxic + 3 * least(coalesce(stem_lean, 0), 2)) / (clean + 4) AS lean"
    )


def _extract_word_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts for clean texts, and each occurrence in toxic texts with a hash of adjacent words."""
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        clean, counts = pc.value_counts(
            split_words(batch["text"].filter(pc.invert(batch["toxic"]))).strings()
        ).flatten()
        toxic = split_words(batch["text"].filter(batch["toxic"]))
        hashes = toxic.hashes().view(np.int64)
        lengths = np.diff(toxic.offsets)
        pos = concat_ranges(0, lengths)
        contexts = 3 * np.roll(hashes, 1) * (pos > 0) + np.roll(hashes, -1) * (
            pos + 1 < np.repeat(lengths, lengths)
        )
        for words, *columns in (
            (clean, pa.nulls(len(clean), pa.int64()), counts),
            (toxic.strings(), contexts, 0 * pos),
        ):
            yield pa.record_batch(
                [words.cast(pa.string()), *columns], ["word", "company", "clean"]
            )


def _augment_with_insults(
    clean: list[str], insults: dict[str, float], count: int
) -> list[str]:
    """Append an insult to sampled clean sentences: unchanged, with a letter inserted, or one deleted if long enough."""
    rng = random.Random(0)

    def obfuscate(word: str) -> str:
        pos = rng.randint(1, max(len(word) - 1, 1))
        longer = word[:pos] + rng.choice(ascii_lowercase) + word[pos:]
        shorter = word[:pos] + word[pos + 1 :]
        return rng.choice(
            [
                word,
                longer,
                longer,
                shorter if len(shorter) >= _MIN_SPELLED_LETTERS else word,
            ]
        )

    return [
        f"{rng.choice(clean)} {obfuscate(word)}"
        for word in rng.choices(list(insults), insults.values(), k=count)
    ]


def _fit_sentence_classifier(
    kernel: LandmarkKernel, toxic: list[str], clean: list[str], cost: float
) -> ToxicityModel:
    """Fit an SVM on the Nystroem features of sentences, oversampling the toxic minority class."""
    toxic = toxic * max(1, len(clean) // (2 * len(toxic)))
    sentences = pa.array(
        [sorted(set(sentence.split())) for sentence in toxic + clean],
        pa.list_(pa.string()),
    )
    words = sentences.values.dictionary_encode()
    offsets = sentences.offsets.to_numpy()
    whitening = kernel.whitening()
    word_features = kernel.times(
        words.dictionary.to_pylist(), whitening.astype(np.float32)
    )
    word_ids = words.indices.to_numpy()
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        features[row, :-1] = word_features[word_ids[start:end]].sum(axis=0)
    weights = _fit_squared_hinge_svm(
        features, np.repeat(np.float32([1, -1]), [len(toxic), len(clean)]), cost
    )
    return ToxicityModel(kernel, whitening @ weights[:-1], float(weights[-1]))


def _fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit the separating hyperplane using Newton's method in the primal (Keerthi and DeCoste, 2005)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(50):
        is_support = labels * (features @ weights) < 1
        support = features[is_support]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / (2 * cost),
            labels[is_support] @ support,
        )
        best = min(
            (
                weights + step * (target.astype(np.float32) - weights)
                for step in (1, 0.5, 0.25, 0.1)
            ),
            key=objective,
        )
        if objective(best) > objective(weights) * (1 - 1e-4):
            break
        weights = best
    return weights


def _calibrate(is_toxic: np.ndarray, margins: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling coefficients. Label smoothing keeps the logistic fit finite on separable data."""
    target = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(inputs.shape[1])
    ridge = 0.1 * np.eye(inputs.shape[1])
    for _ in range(30):
        probabilities = _logistic(inputs @ coefficients)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + ridge
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - target) + ridge @ coefficients
        )
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
