"""Executor-side pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Each boundary depends on at most four neighbouring characters,
so vectorised comparisons find all boundaries in a slice, about ten times as fast as regex matching.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from swipewatch.llm.texts import SPACE, Texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contractions in SPLIT_PATTERN, without the leading apostrophe.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_pre_tokens(
    texts: Texts, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens in order, and each text's offset into that array.

    Each special token is a single pre-token, and the text on either side of it is split independently.
    """
    special_spans = _find_match_spans(texts, special_tokens)
    is_segment_boundary = np.zeros(len(texts.data) + 1, bool)
    is_segment_boundary[texts.offsets] = True
    is_segment_boundary[special_spans] = True

    classes = texts.byte_classes()
    is_split = is_segment_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    _split_trailing_whitespace(
        is_split, is_segment_boundary, texts.octets, classes == SPACE
    )
    _join_contractions(is_split, is_segment_boundary, texts.octets)
    for start, end in special_spans:
        is_split[start + 1 : end] = False
    split_offsets = np.flatnonzero(is_split)
    return texts.cut(split_offsets), np.searchsorted(split_offsets, texts.offsets)


def _split_trailing_whitespace(
    is_split: np.ndarray,
    is_segment_boundary: np.ndarray,
    octets: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before text: a space prefixes the next pre-token, others form their own."""
    next_starts = 1 + np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    )
    last_positions = next_starts - 1
    last_byte = octets[last_positions]
    is_split[next_starts] = last_byte != ord(" ")
    multibyte = np.flatnonzero(last_byte >= 0x80)
    last_positions[multibyte] -= np.where(
        octets[last_positions[multibyte] - 1] >= 0xC0, 1, 2
    )
    is_split[last_positions] = True


def _join_contractions(
    is_split: np.ndarray, is_segment_boundary: np.ndarray, octets: np.ndarray
) -> None:
    """Merge an apostrophe that starts a pre-token with its contraction suffix, and split after the suffix."""
    apostrophes = np.flatnonzero((octets == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[octets[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True


def _find_match_spans(texts: Texts, literals: Sequence[bytes]) -> np.ndarray:
    """Return the byte spans of the leftmost-longest matches of ``literals``."""
    spans = []
    if any(literal in texts.data for literal in literals):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(texts.offsets)
            for match in pattern.finditer(texts.data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)
