"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Training uses FTRL-Proximal (McMahan et al., 2013). Its updates are inherently sequential, so the labelled sample is
hash-partitioned into shards of a fixed target size, each task trains on one shard, and Spark averages the weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.layers import sigmoid
from swipewatch.llm.sampling import labelled_sample
from swipewatch.llm.tasks import map_texts
from swipewatch.llm.texts import OTHER, Texts, slice_texts
from swipewatch.llm.words import Words, mix, ngram_hashes
from swipewatch.workspace import materialize

HASH_BITS = 20
BIAS_INDEX = 1 << HASH_BITS

# Added to each text's word count so that the few n-grams of a very short text are not overweighted.
_SMOOTHING_WORDS = 8


@dataclass(frozen=True)
class QualitySettings:
    """``max_rows`` caps the labelled sample; the last four fields are the standard FTRL-Proximal hyperparameters."""

    max_rows: int = 16_000
    shard_rows: int = 2_000
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 1e-3
    l2: float = 1e-3


class QualityClassifier:
    """Linear model with one weight per n-gram hash bucket, followed by the bias: 4 MiB regardless of training size."""

    def __init__(self, spark: SparkSession, weights: np.ndarray):
        self.weights = weights
        self._shared = spark.sparkContext.broadcast(weights)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on the documents whose ``doc_id`` is labelled 0 or 1. If there are none, all weights are zero."""
        train_df = materialize(
            labelled_sample(docs, labels, label_col, settings.max_rows)
        )
        num_shards = max(1, math.ceil(train_df.count() / settings.shard_rows))

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard_weights = _train_ftrl(shard.sort_by("doc_id"), settings)
            return pa.table(
                {
                    "slot": np.flatnonzero(shard_weights),
                    "weight": shard_weights[shard_weights != 0],
                }
            )

        shards = train_df.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        ).groupBy("shard")
        sums = (
            shards.applyInArrow(fit_shard, "slot bigint, weight double")
            .groupBy("slot")
            .sum("weight")
            .toArrow()
        )
        weights = np.zeros(BIAS_INDEX + 1, np.float32)
        weights[sums[0].to_numpy()] = sums[1].to_numpy() / num_shards
        return cls(docs.sparkSession, weights)

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null texts and texts without words score 0."""
        return map_texts(text_col, partial(_score, self._shared), pa.float64())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return rows scoring at least ``threshold``, unchanged. Duplicate rows are kept or dropped together."""
        return docs.filter(self.score() >= threshold)


def _score(shared_weights: Broadcast, values: pa.Array) -> np.ndarray:
    """Return the sigmoid of the dot product of each text's sparse features and the weights."""
    weights, (words, classes) = shared_weights.value, _tokenize(values)
    word_scores = sum(
        weights[indices] * is_valid
        for indices, is_valid in _hash_ngram_features(words, classes)
    )
    logits = weights[BIAS_INDEX] + np.bincount(
        words.owners(), word_scores, len(values)
    ) / (words.counts + _SMOOTHING_WORDS)
    return np.where(words.counts > 0, sigmoid(logits), 0.0)


def _tokenize(values: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the runs of letters, digits or symbols, with case preserved, and the character class of each run."""
    texts = Texts.of(values)
    classes = texts.byte_classes()
    words = Words.split(texts, classes)
    return words, classes[words.starts]


def _hash_ngram_features(
    words: Words, classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index at each start word and a mask of n-grams that fit in their text."""
    hashes = words.hashes()
    for sequence, max_n in (
        (hashes, 2),
        (_compute_word_shapes(words, classes, hashes), 3),
    ):
        for n in range(1, max_n + 1):
            yield (ngram_hashes(sequence, n) >> (64 - HASH_BITS)).view(
                np.int64
            ), words.begins_ngram(n)


def _compute_word_shapes(
    words: Words, classes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's shape and whether it repeats a recent word. These features generalise to unseen words."""
    first_byte = words.texts.octets[words.starts]
    last_byte = words.texts.octets[words.ends - 1]
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & words.begins_ngram(
            lag + 1
        )[:-lag]
    flags = (
        (first_byte >= ord("A")) & (first_byte <= ord("Z")),
        (last_byte >= ord("A")) & (last_byte <= ord("Z")),
        (classes == OTHER) & (words.ends - words.starts > 1),
        is_repeat,
    )
    shapes = classes
    for flag in flags:
        shapes = 2 * shapes + flag
    return mix(shapes.astype(np.uint64))


def _extract_sparse_features(
    values: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature indices and length-normalised counts. The bias feature is always 1."""
    words, classes = _tokenize(values)
    row_bits = words.owners() << HASH_BITS
    keys = np.concatenate(
        [
            (row_bits | indices)[is_valid]
            for indices, is_valid in _hash_ngram_features(words, classes)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(1, len(values)) << HASH_BITS)
    for indices, row_counts, length in zip(
        np.split(keys % BIAS_INDEX, bounds), np.split(counts, bounds), words.counts
    ):
        yield np.int32(np.append(indices, BIAS_INDEX)), np.float32(
            np.append(row_counts / (length + _SMOOTHING_WORDS), 1)
        )


def _train_ftrl(examples: pa.Table, settings: QualitySettings) -> np.ndarray:
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    features = [
        vector
        for chunk in slice_texts(texts)
        for vector in _extract_sparse_features(texts[chunk])
    ]
    linear_terms = np.zeros(BIAS_INDEX + 1)
    grad_norms = np.zeros(BIAS_INDEX + 1)

    def solve_weights(linear_term: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised cumulative loss; ``grad_norm`` is sqrt(sum(gradient ** 2))."""
        thresholded = np.copysign(
            np.maximum(np.abs(linear_term) - settings.l1, 0), -linear_term
        )
        return thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(labels)):
            indices, values = features[row]
            linear_term, grad_norm = linear_terms[indices], grad_norms[indices]
            weights = solve_weights(linear_term, grad_norm)
            gradient = (sigmoid(weights @ values) - labels[row]) * values
            grad_norms[indices] = new_grad_norm = np.sqrt(
                grad_norm * grad_norm + gradient * gradient
            )
            linear_terms[indices] = (
                linear_term
                + gradient
                - (new_grad_norm - grad_norm) / settings.alpha * weights
            )
    return solve_weights(linear_terms, grad_norms)
