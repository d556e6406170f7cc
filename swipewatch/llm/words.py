"""Executor-side vectorized tokenization and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.llm.texts import LETTER, NUMBER, Texts, expand_list_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``w`` spans the bytes ``starts[w]:ends[w]``; text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Texts, byte_classes: np.ndarray) -> "Words":
        """Tokenize texts into runs of bytes with the same class, dropping runs of class zero."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return cls(
            texts,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, texts.offsets),
        )

    @classmethod
    def folded(cls, values: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric runs, ignoring case, whitespace and punctuation."""
        texts = Texts.of(pc.utf8_lower(values))
        byte_classes = texts.byte_classes()
        return cls.split(texts, (byte_classes == LETTER) | (byte_classes == NUMBER))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)

    def begins_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        is_ngram_start = np.ones(len(self.starts), bool)
        for offset_from_end in range(1, n):
            is_ngram_start[
                self.offsets[1:][self.counts >= offset_from_end] - offset_from_end
            ] = False
        return is_ngram_start


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a seed-dependent bijection on 64-bit values."""
    values = values + np.uint64(int(_GOLDEN_GAMMA) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte chunks."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def read_chunks(chunk_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return (
            uint64_windows[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(span_ends - chunk_starts, 8)]
        )

    lengths = ends - starts
    hashes = read_chunks(starts, ends) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    parent_indices, chunk_indices = expand_list_indices((lengths[long_spans] - 1) // 8)
    spans = long_spans[parent_indices]
    offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        spans,
        mix(
            read_chunks(starts[spans] + offsets, ends[spans])
            + offsets.astype(np.uint64) * _GOLDEN_GAMMA
        ),
    )
    return mix(hashes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array."""
    combined = hashes.copy()
    for offset in range(1, n):
        combined *= _GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix(combined, n)
