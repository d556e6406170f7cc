"""Toxicity classifier that runs a bidirectional GRU with attention pooling over sliding windows of words.

Each word is represented by the word itself and its character n-grams, so unseen variants of a known insult are
recognised. A text's score is the maximum over its windows, so one toxic passage is enough to flag a text of any length.

Labels are document-level, but only a few words out of thousands are relevant. To help the network find them, Spark
first computes the document frequency of each word and n-gram in toxic and clean documents. An evidence score derived
from these counts is used as an input feature alongside the learned embeddings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.columns import text_or_empty
from swipewatch.llm.layers import (
    Adam,
    AttentionPooling,
    BackwardFn,
    Bidirectional,
    Gru,
    Linear,
    sigmoid,
)
from swipewatch.llm.sampling import labelled_sample, sample_texts
from swipewatch.llm.tasks import WorkerCachedBroadcast, map_texts
from swipewatch.llm.texts import distinct, expand_list_indices, slice_texts
from swipewatch.llm.words import Words, hash_spans, mix
from swipewatch.workspace import materialize

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
NGRAM_BYTES = 5

_EMBEDDING_SIZE = 3
_SHARED_HASH_BUCKETS = 1 << 18
_HIDDEN_SIZE = 8
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and training hyperparameters.

    Evidence scores are computed from at most ``max_rows`` labelled documents and stored for every term that occurs in
    a toxic one. Other terms have zero evidence; the ``max_terms`` most frequent get dedicated embeddings, and the rest
    share hash buckets.

    The network is trained in one process, on at most ``network_rows`` of those documents and ``network_bytes`` of text.
    ``toxic_weight`` is the cost of a false negative relative to a false positive.
    """

    max_rows: int = 20_000
    max_terms: int = 200_000
    network_rows: int = 3_000
    network_bytes: int = 12 << 20
    toxic_weight: float = 3.0
    steps: int = 160
    batch_rows: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.1


class ToxicityClassifier:
    """Scores text for toxicity. Model size is bounded by ``max_terms`` and the sampled toxic documents' vocabulary."""

    def __init__(self, spark: SparkSession, network: "WindowNetwork"):
        self._network = WorkerCachedBroadcast(
            spark, cloudpickle.dumps(network), cloudpickle.loads
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityClassifier":
        """Train on the texts whose ``doc_id`` is labelled 0 or 1. If there are none, every window scores 0.5."""
        examples = materialize(labelled_sample(docs, labels, label, settings.max_rows))
        network = WindowNetwork(_count_terms(examples, settings.max_terms))
        sample = sample_texts(
            examples,
            ["doc_id", "label"],
            "text",
            settings.network_rows,
            settings.network_bytes,
        )
        network.train(sample.toArrow(), settings)
        return cls(docs.sparkSession, network)

    def score(self, text: Column | str = "text") -> Column:
        """Return the maximum toxicity probability over the text's windows, or 0 if it is null or has no words."""
        return map_texts(
            text_or_empty(text), partial(_score, self._network), pa.float64()
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Duplicates are all kept or all dropped."""
        return docs.where(self.score() < threshold)


def _score(network: WorkerCachedBroadcast, values: pa.Array) -> np.ndarray:
    return network.get().score(values)


class Terms:
    """The distinct words in a batch of texts and their terms: the word itself, followed by its character n-grams."""

    def __init__(self, values: pa.Array):
        self.words = words = Words.folded(values)
        self.codes, word_hashes = pd.factorize(words.hashes())
        occurrence_indices = np.empty(len(word_hashes), np.int64)
        occurrence_indices[self.codes] = np.arange(len(self.codes))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]

        self.counts = 1 + np.maximum(ends - starts - NGRAM_BYTES + 1, 1)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.owners, positions = expand_list_indices(self.counts)
        ngram_starts = starts[self.owners] + np.maximum(positions - 1, 0)
        word_ends = ends[self.owners]
        ngram_ends = np.minimum(ngram_starts + NGRAM_BYTES, word_ends)
        # Distinguish prefixes and suffixes from the same n-gram in the middle of a word.
        boundary_flags = (positions == 1) + 2 * (ngram_ends == word_ends)
        self.hashes = hash_spans(
            words.texts.data, ngram_starts, ngram_ends
        ) + boundary_flags.astype(np.uint64)
        self.hashes[self.firsts] = mix(word_hashes)

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and their document frequencies."""
        term_codes, terms = pd.factorize(self.hashes)
        text_indices, codes = np.divmod(
            distinct(self.words.owners() << 32 | self.codes), 1 << 32
        )
        word_indices, positions = expand_list_indices(self.counts[codes])
        pairs = distinct(
            text_indices[word_indices] << 32
            | term_codes[self.firsts[codes][word_indices] + positions]
        )
        return terms, np.bincount(pairs & 0xFFFFFFFF, minlength=len(terms))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of word codes (one window per row, padded with -1) and each window's text index."""
        words = self.words
        extra_window_counts = -(
            -np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        text_indices, window_indices = expand_list_indices(
            (words.counts > 0) + extra_window_counts
        )
        positions = (words.offsets[text_indices] + WINDOW_STRIDE * window_indices)[
            :, None
        ] + np.arange(WINDOW_WORDS)
        return (
            np.where(
                positions < words.offsets[text_indices + 1, None],
                self.codes.take(positions, mode="clip"),
                -1,
            ),
            text_indices,
        )


def _count_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the vocabulary terms with their ``toxic`` and ``clean`` document frequencies."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in slice_texts(texts):
                    terms, counts = Terms(texts[chunk]).document_counts()
                    toxic = counts * label
                    yield pa.record_batch(
                        {
                            "term": terms.view(np.int64),
                            "toxic": toxic,
                            "clean": counts - toxic,
                        }
                    )

    # Deduplicate texts so that copies do not inflate the counts.
    counts = (
        examples.select("text", "label")
        .distinct()
        .mapInArrow(count_partition_terms, "term bigint, toxic bigint, clean bigint")
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    totals = materialize(totals)
    frequent_clean_terms = totals.where(
        (F.col("toxic") == 0) & (F.col("clean") > 1)
    ).orderBy(F.desc("clean"), "term")
    return (
        totals.where(F.col("toxic") > 0)
        .union(frequent_clean_terms.limit(max_terms))
        .toArrow()
    )


class WindowNetwork:
    """Neural network that scores windows of words.

    Its lookup tables have one row per entry in ``terms``, followed by shared hash buckets for out-of-vocabulary terms.
    """

    def __init__(self, terms: pa.Table):
        rng = np.random.default_rng(0)
        self._terms = pd.Index(terms["term"].to_numpy().view(np.uint64))
        counts = (
            terms[name].to_numpy().astype(np.int32) for name in ("toxic", "clean")
        )
        self._toxic, self._clean = (
            np.pad(class_counts, (0, _SHARED_HASH_BUCKETS)) for class_counts in counts
        )
        self._embeddings = np.zeros(
            (len(terms) + _SHARED_HASH_BUCKETS, _EMBEDDING_SIZE), np.float32
        )
        self._reader = Bidirectional(Gru, 2 * (1 + _EMBEDDING_SIZE), _HIDDEN_SIZE, rng)
        self._pooling = AttentionPooling(2 * _HIDDEN_SIZE, rng)
        self._output = Linear(2 * _HIDDEN_SIZE, 1, rng, scale=0.0)
        self._evidence = self._weigh_evidence()

    def score(self, values: pa.Array) -> np.ndarray:
        terms = Terms(values)
        windows, text_indices = terms.windows()
        vectors = self._word_vectors(terms, self._evidence)
        scores = np.zeros(len(values))
        np.maximum.at(
            scores,
            text_indices,
            sigmoid(self._all_margins(vectors, windows).astype(np.float64)),
        )
        return scores

    def train(self, examples: pa.Table, settings: ToxicitySettings) -> None:
        """Train on one batch of toxic and one batch of clean documents per step.

        The first half of training is a warm-up: embeddings are frozen and evidence scores select each text's most
        toxic window. An untrained network would select windows at random and overfit through the embeddings.
        """
        rng = np.random.default_rng(0)
        weights = self._reader.weights + self._pooling.weights + self._output.weights
        optimiser = Adam(weights, settings.learning_rate, settings.steps)
        texts = [
            examples["text"].filter(pc.equal(examples["label"], label)).combine_chunks()
            for label in (0, 1)
        ]
        evidence = [
            self._weigh_evidence(own_clean=1),
            self._weigh_evidence(own_toxic=1),
        ]
        class_weights = np.array(
            [len(texts[0]), settings.toxic_weight * len(texts[1])]
        ) / max(len(examples), 1)
        for step in range(settings.steps):
            is_warmup = 2 * step < settings.steps
            for label in (0, 1):
                batch = Terms(
                    texts[label].take(
                        rng.permutation(len(texts[label]))[: settings.batch_rows]
                    )
                )
                if len(batch.codes):
                    vector_grads = self._learn(
                        batch,
                        label,
                        evidence[label],
                        float(class_weights[label]),
                        is_warmup,
                    )
                    if not is_warmup:
                        self._move_embeddings(
                            batch, settings.embedding_rate * vector_grads
                        )
            optimiser.step()

    def _weigh_evidence(self, own_toxic: int = 0, own_clean: int = 0) -> np.ndarray:
        """Score each term from 0 to 4 by the confidence that it occurs only in toxic documents.

        Training uses leave-one-out counts: a document's own contribution is subtracted to avoid target leakage.
        """
        toxic = np.maximum(self._toxic - own_toxic, 0)
        clean = np.maximum(self._clean - own_clean, 0)
        return (4 * (toxic / (toxic + 2 * clean + 2)) ** 3).astype(np.float32)

    def _rows(self, terms: Terms) -> np.ndarray:
        indices = self._terms.get_indexer(terms.hashes)
        return np.where(
            indices >= 0,
            indices,
            len(self._terms) + (terms.hashes % _SHARED_HASH_BUCKETS).astype(np.int64),
        )

    def _word_vectors(self, terms: Terms, evidence: np.ndarray) -> np.ndarray:
        """Build one feature vector per distinct word, plus a final row of zeros for padding.

        Each vector holds the word's evidence and embedding, then the maximum evidence and mean embedding of its terms.
        """
        rows = self._rows(terms)
        vectors = np.zeros((len(terms.firsts) + 1, 2, 1 + _EMBEDDING_SIZE), np.float32)
        word_features = vectors[:-1, 0]
        subword_features = vectors[:-1, 1]
        word_features[:, 0], word_features[:, 1:] = (
            evidence[rows[terms.firsts]],
            self._embeddings[rows[terms.firsts]],
        )
        np.maximum.at(subword_features[:, 0], terms.owners, evidence[rows])
        for column, embedding in enumerate(self._embeddings.take(rows, axis=0).T, 1):
            subword_features[:, column] = (
                np.bincount(terms.owners, embedding, len(word_features)) / terms.counts
            )
        return vectors.reshape(len(vectors), -1)

    def _margins(
        self, vectors: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        mask = (windows.T >= 0)[:, None].astype(np.float32, order="C")
        states, states_backward = self._reader(
            vectors.take(windows.T, axis=0).swapaxes(1, 2), mask
        )
        pooled, pooled_backward = self._pooling(states, mask)
        margins, margins_backward = self._output(pooled)
        return margins[0], lambda gradient: states_backward(
            pooled_backward(margins_backward(gradient[None]))
        )

    def _all_margins(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        margins = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            chunk = slice(start, start + _WINDOWS_PER_BATCH)
            margins[chunk], _ = self._margins(vectors, windows[chunk])
        return margins

    def _learn(
        self,
        terms: Terms,
        label: int,
        evidence: np.ndarray,
        weight: float,
        is_warmup: bool,
    ) -> np.ndarray:
        """Accumulate log loss gradients for each text's top-scoring window and return the word vector gradients."""
        windows, text_indices = terms.windows()
        vectors = self._word_vectors(terms, evidence)
        scores = (
            vectors.sum(axis=1)[windows].max(axis=1)
            if is_warmup
            else self._all_margins(vectors, windows)
        )
        top_windows = windows[
            np.lexsort((-scores, text_indices))[np.diff(text_indices, prepend=-1) > 0]
        ]
        margins, backward = self._margins(vectors, top_windows)
        vector_grads = np.zeros_like(vectors)
        np.add.at(
            vector_grads,
            top_windows.T,
            backward((sigmoid(margins) - label) * weight / len(top_windows)).swapaxes(
                1, 2
            ),
        )
        return vector_grads[:-1]

    def _move_embeddings(self, terms: Terms, vector_grads: np.ndarray) -> None:
        """Update the embeddings with plain SGD, since each batch's gradients are sparse."""
        word_grads, subword_grads = vector_grads.reshape(-1, 2, 1 + _EMBEDDING_SIZE)[
            :, :, 1:
        ].swapaxes(0, 1)
        term_grads = (subword_grads / terms.counts[:, None])[terms.owners]
        term_grads[terms.firsts] += word_grads
        nonzero_indices = np.flatnonzero(term_grads.any(axis=1))
        np.subtract.at(
            self._embeddings,
            self._rows(terms)[nonzero_indices],
            term_grads[nonzero_indices],
        )
