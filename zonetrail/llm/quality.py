"""Text quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are
scaled by their log-count ratio between high- and low-quality texts (Wang and Manning, "Baselines
and bigrams", 2012), and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh
et al., 2008). Word shapes generalise to unseen words, capturing all caps, symbols and repetition.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import distinct, mix64, is_run_start
from zonetrail.llm.tables import sample_labelled_docs
from zonetrail.llm.texts import Words, ngram_hashes, text_udf
from zonetrail.sources.scratch import materialise

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)

_MODEL_SCHEMA = "ratios array<float>, weights array<float>, bias double"
_SMOOTHING = 1.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 100
# Sigmoid slope, chosen so that a text on the margin boundary scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0
_LONG_WORD = 6

# Word-shape class of each byte: lowercase, uppercase or digit. Symbols map to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASS[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM: ``NUM_FEATURES`` log-count ``ratios`` and ``weights``, plus a ``bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1 by applying a sigmoid to its SVM margin."""
        features = indicators(texts)
        row_indices = features.value_parent_indices().to_numpy()
        feature_indices = features.values.to_numpy()
        scaled = self.ratios[feature_indices]
        dot_products = np.bincount(
            row_indices, scaled * self.weights[feature_indices], len(texts)
        )
        norms = np.sqrt(np.bincount(row_indices, scaled * scaled, len(texts)))
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        has_words = features.value_lengths().to_numpy() > 0
        return pa.array(has_words * (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_indicators: int = 16_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on ``docs`` using binary ``labels`` (``doc_id``, ``label``).

    Training runs in a single task on a sample of whole texts, capped at ``max_examples`` documents
    and at ``max_indicators`` distinct n-grams summed across them. With no examples, every text that
    has words scores 0.5. With examples of only one class, such texts are assigned to that class.
    """
    features = text_udf(indicators, "array<int>")("text").alias("features")
    sample = sample_labelled_docs(docs, labels, max_examples).select(
        "draw", "label", features
    )
    sample = materialise(sample.withColumn("size", F.size("features")))
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    cumulative_sizes = np.cumsum(sizes["size"].to_numpy())
    num_examples = np.searchsorted(cumulative_sizes, max_indicators, side="right")
    if not num_examples:
        return fit_examples([], np.zeros(0, dtype=int), cost)
    sample_keys, cumulative_sizes = (
        sizes["draw"].to_numpy()[:num_examples],
        cumulative_sizes[:num_examples],
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Store all examples in one contiguous buffer so the worker can release it in full.
        rows = np.split(
            np.empty(cumulative_sizes[-1], dtype=np.int32), cumulative_sizes[:-1]
        )
        labels = np.empty(num_examples, dtype=int)
        for batch in batches:
            row_indices = np.searchsorted(sample_keys, batch["draw"])
            labels[row_indices] = batch["label"]
            for row_index, features in zip(row_indices, batch["features"]):
                rows[row_index][:] = features.values
        model = fit_examples(rows, labels, cost)
        yield pa.record_batch({name: [value] for name, value in vars(model).items()})

    sample = sample.filter(F.col("draw") <= int(sample_keys[-1]))
    ratios, weights, bias = (
        sample.coalesce(1).mapInArrow(fit_partition, _MODEL_SCHEMA).toArrow().columns
    )
    return QualityModel(
        ratios[0].values.to_numpy(), weights[0].values.to_numpy(), bias[0].as_py()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on ``text``, which is not truncated. Null texts and texts without words
    score 0. Duplicate rows are kept, and existing ``score`` and ``predicted`` columns are
    overwritten. No shuffle is required.
    """
    scored = docs.withColumn("score", text_udf(model.scores, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def indicators(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed feature indices of each text."""
    words = Words(texts)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    word_hashes = words.hashes()
    shape_hashes = _word_shape_hashes(
        words,
        repeats=~is_run_start(word_hashes, np.repeat(row_keys[:-1], words.counts)),
    )
    feature_keys = []
    for tokens, ngram_sizes in (
        (word_hashes, WORD_NGRAMS),
        (shape_hashes, SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            hashes, counts = ngram_hashes(tokens, words.counts, n)
            feature_keys.append(
                np.repeat(row_keys[:-1], counts) | hashes >> (64 - FEATURE_BITS)
            )
    unique_keys = distinct(np.concatenate(feature_keys))
    offsets = np.searchsorted(unique_keys, row_keys).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, (unique_keys & (NUM_FEATURES - 1)).astype(np.int32)
    )


def fit_examples(
    rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit the model to examples given as arrays of distinct feature indices."""
    counts = np.zeros((2, NUM_FEATURES), dtype=np.float32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + _SMOOTHING
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_FEATURES, dtype=np.float32)
    if counts.any(axis=1).all():
        ratios[seen] = np.log(positive_probs / negative_probs)

    norms = [np.linalg.norm(ratios[features]) or 1 for features in rows]
    weights, bias = dual_coordinate_descent(
        rows, lambda i: ratios.take(rows[i]) / norms[i], 2.0 * labels - 1, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    get_values: Callable[[int], np.ndarray],
    signs: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias minimising half their squared norm plus ``cost`` times hinge loss.

    Example ``i`` is a sparse vector with indices ``rows[i]`` and values ``get_values(i)``. Each step
    solves the dual problem exactly for one example's Lagrange multiplier.
    """
    weights, bias = np.zeros(NUM_FEATURES), 0.0
    multipliers = np.zeros(len(rows))
    hessian_diag = [
        float(values @ values) + 1 for values in map(get_values, range(len(rows)))
    ]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            values = get_values(i)
            gradient = signs[i] * (weights.take(rows[i]) @ values + bias) - 1
            step = (
                min(max(multipliers[i] - gradient / hessian_diag[i], 0), cost)
                - multipliers[i]
            )
            if step:
                multipliers[i] += step
                weights[rows[i]] += step * signs[i] * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _word_shape_hashes(words: Words, repeats: np.ndarray) -> np.ndarray:
    """Hash each word's leading and trailing byte classes, capped length and ``repeats`` flag."""
    shapes = (2 * np.minimum(words.ends - words.starts, _LONG_WORD) + repeats).astype(
        np.uint64
    )
    for offsets in (words.starts, words.starts + 1, words.ends - 1):
        shapes = (
            shapes << 8 | _BYTE_CLASS[words.data[np.minimum(offsets, words.ends - 1)]]
        )
    return mix64(shapes)
