"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np
import pyarrow as pa

from swipewatch.llm.texts import Texts, expand_list_indices

# Alignment scores for a word match, a substitution, and a gap (insertion or deletion).
MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

_PAIRS_PER_BATCH = 256
_START_BITS = 12


def align_locally(needles: pa.Array, haystacks: pa.Array) -> pa.Array:
    """Return each pair's best alignment score (``points``) and its word span in the haystack (``first`` to ``end``).

    Sequences are packed as little-endian 32-bit integers, one per word. A haystack must have fewer than 4,096 words.
    """
    results = np.zeros((3, len(needles)), np.int32)
    for start in range(0, len(needles), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        results[:, batch] = _align(
            _pad_sequences(needles[batch], -1), _pad_sequences(haystacks[batch], -2)
        )
    return pa.StructArray.from_arrays(list(results), ["points", "first", "end"])


def _pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
    packed = Texts.of(sequences)
    lengths = np.diff(packed.offsets) // 4
    padded = np.full((len(lengths), lengths.max()), pad_value, np.int64)
    padded[expand_list_indices(lengths)] = np.frombuffer(packed.data, "<u4")
    return padded


def _align(
    needles: np.ndarray, haystacks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill the scoring matrices row by row. Each cell packs a score (high bits) and its start column (low bits)."""
    match, mismatch, gap = (
        np.int32(score << _START_BITS)
        for score in (MATCH_SCORE, MISMATCH_SCORE, GAP_SCORE)
    )
    initial_row = np.arange(haystacks.shape[1] + 1, dtype=np.int32)
    gap_penalties = gap * initial_row
    row = np.tile(initial_row, (len(needles), 1))
    best = row.copy()
    for words in needles.T:
        diagonal = row[:, :-1] + np.where(haystacks == words[:, None], match, mismatch)
        row = np.maximum(row + gap, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, the best horizontal gap score is a running maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], 1 << _START_BITS)
    return scores, starts, ends
