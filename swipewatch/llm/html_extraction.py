"""Extract the main text of web pages with a recurrent block labeller (after Leonhardt et al., 2020).

A page is modelled as a sequence of leaf blocks. Each block is represented by its ancestor tags and hashed words, and
a bidirectional LSTM labels it using the whole page as context.

No manual labels are needed: semantic markup such as ``<article>`` provides weak supervision. The markup features are
masked in a fraction of the training examples, so the model also generalises to pages without such markup.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import text_or_empty
from swipewatch.llm.html_blocks import (
    BOILERPLATE_FLAG,
    FIRST_NAME_BIT,
    MAIN_FLAG,
    PATH_BITS,
    TEXT_TAG_BITS,
    Block,
    split_blocks,
)
from swipewatch.llm.html_layouts import LayoutGenerator
from swipewatch.llm.layers import Adam, BackwardFn, Bidirectional, Linear, Lstm, sigmoid
from swipewatch.llm.sampling import sample_texts
from swipewatch.llm.tasks import map_texts
from swipewatch.llm.words import Words

WORD_HASH_BUCKETS = 32

_INPUT_SIZE = PATH_BITS + 1 + WORD_HASH_BUCKETS + 2
_MARKUP_FEATURES = slice(TEXT_TAG_BITS, PATH_BITS + 1)
_BLOCK_SIZE = 24
_HIDDEN_SIZE = 12
_BLOCKS_PER_BATCH = 4096


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings. The model trains in one process, on at most ``max_pages`` pages and ``max_bytes`` of HTML.

    The sample is augmented with ``layouts`` synthetic pages generated from its words. ``unmarked_share`` is the
    fraction of training examples whose markup features are masked.
    """

    max_pages: int = 300
    max_bytes: int = 8 << 20
    layouts: int = 600
    unmarked_share: float = 0.3
    epochs: int = 8
    batch_blocks: int = 768
    learning_rate: float = 0.02


def extract_main_text(
    pages: DataFrame, labeller: "BlockLabeller | None" = None
) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length ``n_chars``, overwriting those columns if present.

    If no labeller is given, one is fitted on ``pages``. Null, empty and boilerplate-only pages yield an empty string.
    Malformed HTML is parsed on a best-effort basis. A page's text does not depend on the other pages in its batch.
    """
    labeller = labeller or BlockLabeller.fit(pages)
    extracted = pages.withColumn("text", labeller.main_text("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


class BlockLabeller:
    """Bidirectional LSTM of about 7,000 parameters that classifies blocks as main content or boilerplate."""

    def __init__(self) -> None:
        rng = np.random.default_rng(0)
        self._describe = Linear(_INPUT_SIZE, _BLOCK_SIZE, rng)
        self._read = Bidirectional(Lstm, _BLOCK_SIZE, _HIDDEN_SIZE, rng)
        self._decide = Linear(_BLOCK_SIZE + 2 * _HIDDEN_SIZE, 1, rng)

    @classmethod
    def fit(
        cls, pages: DataFrame, settings: LabellerSettings = LabellerSettings()
    ) -> "BlockLabeller":
        """Fit on a sample of the ``html`` column, or on synthetic pages alone if none has main-content markup."""
        htmls = pages.select(text_or_empty("html").alias("html"))
        sample = sample_texts(
            htmls, ["html"], "html", settings.max_pages, settings.max_bytes
        ).collect()
        parsed_pages = [
            split_blocks(html) for html in sorted({row.html for row in sample})
        ]
        generator = LayoutGenerator(
            [
                word
                for blocks in parsed_pages
                for block in blocks
                for word in block.text.split()
            ]
        )
        parsed_pages += [
            split_blocks(generator.page()) for _ in range(settings.layouts)
        ]

        training_pages = [
            blocks for blocks in parsed_pages if _get_main_content_mask(blocks).any()
        ]
        labeller = cls()
        labeller.train(
            training_pages,
            [_get_main_content_mask(blocks) for blocks in training_pages],
            settings,
        )
        return labeller

    def main_text(self, html: Column | str) -> Column:
        """Return a column of each page's main-content blocks, space-separated and in document order."""
        return map_texts(text_or_empty(html), partial(_extract, self), pa.string())

    def train(
        self,
        pages: Sequence[list[Block]],
        labels: Sequence[np.ndarray],
        settings: LabellerSettings,
    ) -> None:
        """Minimise the log loss over all blocks. ``labels`` holds one main-content mask per page."""
        rng = np.random.default_rng(0)
        features = _vectorize_blocks(pages)
        batches = list(_batch_by_length(pages, settings.batch_blocks))
        weights = self._describe.weights + self._read.weights + self._decide.weights
        optimiser = Adam(
            weights, settings.learning_rate, settings.epochs * len(batches), decay=0.05
        )
        for _ in range(settings.epochs):
            for batch in (
                batches[batch_index] for batch_index in rng.permutation(len(batches))
            ):
                inputs, mask = _pad([features[page_index] for page_index in batch])
                targets, _ = _pad([labels[page_index][:, None] for page_index in batch])
                inputs[:, _MARKUP_FEATURES] *= (
                    rng.random(len(batch)) >= settings.unmarked_share
                )
                logits, backward = self._margins(inputs, mask)
                backward((sigmoid(logits) - targets) * mask / mask.sum())
                optimiser.step()

    def label(self, pages: Sequence[list[Block]]) -> list[np.ndarray]:
        """Predict a boolean mask of the main-content blocks for each page."""
        features = _vectorize_blocks(pages)
        labels = [np.zeros(0, bool)] * len(pages)
        for batch in _batch_by_length(pages, _BLOCKS_PER_BATCH):
            logits, _ = self._margins(
                *_pad([features[page_index] for page_index in batch])
            )
            for i, page_index in enumerate(batch):
                labels[page_index] = logits[: len(pages[page_index]), 0, i] > 0
        return labels

    def _margins(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        projection, projection_backward = self._describe(inputs)
        embeddings = np.tanh(projection)
        context, context_backward = self._read(embeddings, mask)
        logits, logits_backward = self._decide(
            np.concatenate([embeddings, context], axis=1)
        )

        def backward(gradient: np.ndarray) -> np.ndarray:
            grad_embeddings, grad_context = np.split(
                logits_backward(gradient), [_BLOCK_SIZE], axis=1
            )
            return projection_backward(
                (grad_embeddings + context_backward(grad_context)) * (1 - embeddings**2)
            )

        return logits, backward


def _extract(labeller: BlockLabeller, htmls: pa.Array) -> pa.Array:
    pages = [split_blocks(html) for html in htmls.to_pylist()]
    articles = map(compress, pages, labeller.label(pages))
    return pa.array(
        [" ".join(block.text for block in article) for article in articles], pa.string()
    )


def _get_main_content_mask(blocks: Sequence[Block]) -> np.ndarray:
    return np.array(
        [block.path & (MAIN_FLAG | BOILERPLATE_FLAG) == MAIN_FLAG for block in blocks],
        bool,
    )


def _vectorize_blocks(pages: Sequence[list[Block]]) -> list[np.ndarray]:
    """Build a feature matrix for each page, with one row per block.

    The features are the path bits, whether the page has main-content markup, hashed word frequencies, log word count
    and link density.
    """
    blocks = [block for page in pages for block in page]
    lengths = [len(page) for page in pages]
    path_bytes = b"".join(
        block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks
    )
    words = Words.folded(pa.array([block.text for block in blocks], pa.string()))
    flat_indices = words.owners() * WORD_HASH_BUCKETS + (
        words.hashes().view(np.int64) & WORD_HASH_BUCKETS - 1
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)
    columns = [
        np.unpackbits(np.frombuffer(path_bytes, np.uint8), bitorder="little").reshape(
            -1, PATH_BITS
        ),
        np.repeat([_get_main_content_mask(page).any() for page in pages], lengths),
        word_counts / (words.counts[:, None] + 4),
        np.log1p(np.minimum(words.counts, 200)) / 3,
        [block.link_share for block in blocks],
    ]
    features = np.column_stack(columns).astype(np.float32)
    # Weight the semantic flags above the hashed name tokens, which collide and vary between sites.
    features[:, TEXT_TAG_BITS:FIRST_NAME_BIT] *= 3
    features[:, FIRST_NAME_BIT:PATH_BITS] /= 4
    return np.split(features, np.cumsum(lengths[:-1], dtype=int))


def _batch_by_length(
    pages: Sequence[list[Block]], max_blocks: int
) -> Iterator[list[int]]:
    """Yield the indices of non-empty pages in batches of similar length.

    A batch holds at most ``max_blocks`` blocks after padding, unless it consists of a single page.
    """
    batch = []
    for length, page_index in sorted(
        (len(blocks), page_index) for page_index, blocks in enumerate(pages) if blocks
    ):
        if batch and length * (len(batch) + 1) > max_blocks:
            yield batch
            batch = []
        batch.append(page_index)
    if batch:
        yield batch


def _pad(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.zeros(
        (lengths.max(), len(sequences), sequences[0].shape[1]), np.float32
    )
    for i, sequence in enumerate(sequences):
        padded[: len(sequence), i] = sequence
    return padded.swapaxes(1, 2), (
        np.arange(lengths.max())[:, None, None] < lengths
    ).astype(np.float32)
