"""Executor-side word shingling, and the global shingle orderings used for prefix filtering."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from swipewatch.llm.counters import get_counter_indices
from swipewatch.llm.texts import Texts, distinct
from swipewatch.llm.words import Words, mix, ngram_hashes

# A shingle's sort key packs its frequency level above HASH_BITS bits of its hash. Counts within the noise threshold
# map to the first NOISE_LEVELS levels. Higher counts add LEVEL_SCALE * log1p(excess) levels.
HASH_BITS = 48
NOISE_LEVELS = 255
LEVEL_SCALE = 1024

_IS_NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of ``size``-word shingles, splitting on ASCII whitespace and lowercasing only A to Z.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(values: pa.Array, size: int) -> list[np.ndarray]:
    """Return the hashes of each text's ``shingle_set``."""
    texts = Texts.of(values)
    is_word = np.frombuffer(texts.data.translate(_IS_NOT_SPACE), np.uint8)
    words = Words.split(Texts(texts.data.lower(), texts.offsets), is_word)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, size)
    return [
        (
            distinct(ngrams[start : end - size + 1])
            if end - start >= size
            else ngram_hashes(hashes[start:end], size)[:1]
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


@dataclass(frozen=True)
class GlobalOrders:
    """Global shingle orderings. Any ordering gives correct results, but sorting frequent shingles last is faster.

    Ordering 0 sorts by estimated frequency. Each later ordering applies a new permutation to the shingles whose
    counts are within the noise threshold, and still sorts the clearly frequent ones last.
    """

    levels: np.ndarray

    @staticmethod
    def levels_of(counts: np.ndarray) -> np.ndarray:
        """Quantise each counter's document count to a frequency level."""
        min_count = counts.min()
        median_count = np.median(counts)
        noise_threshold = median_count + 5 * np.sqrt(median_count + 1)
        base_levels = NOISE_LEVELS * np.minimum(
            (counts - min_count) / (noise_threshold - min_count), 1
        )
        return (
            base_levels
            + LEVEL_SCALE * np.log1p(np.maximum(counts - noise_threshold, 0))
        ).astype(np.uint16)

    def keys(self, hashes: np.ndarray, ordering: int) -> np.ndarray:
        """Return shingle sort keys for ``ordering``. Later orderings only compare pairs, so 32 bits are enough."""
        levels = self.levels[get_counter_indices(hashes)].astype(np.uint64)
        if ordering == 0:
            return (levels << HASH_BITS | mix(hashes) >> (64 - HASH_BITS)).view(
                np.int64
            )
        coarse_levels = np.minimum(
            (levels > NOISE_LEVELS) * (1 + levels // LEVEL_SCALE), 15
        )
        return (coarse_levels << 27 | mix(hashes, ordering) >> 37).astype(np.int32)

    def prefixes(
        self, sets: list[np.ndarray], lengths: np.ndarray, ordering: int
    ) -> pa.ListArray:
        """Return the first ``lengths[i]`` sort keys of each set ``i`` under ``ordering``."""
        keys = np.split(
            self.keys(np.concatenate(sets), ordering),
            np.cumsum([len(hashes) for hashes in sets]),
        )
        prefix_keys = [
            np.sort(set_keys)[:length] for set_keys, length in zip(keys, lengths)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, prefix_keys)]), np.concatenate(prefix_keys)
        )
