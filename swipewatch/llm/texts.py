"""Executor-side text batches, stored in one contiguous byte buffer for vectorised NumPy processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

SPACE, LETTER, NUMBER, OTHER = range(4)

# Vectorised code needs about twenty times its input size in memory, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

_CLASS_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}


@dataclass(frozen=True)
class Texts:
    """A batch of texts in which text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def cut(self, bounds: np.ndarray) -> pa.Array:
        """Return the byte ranges between consecutive bounds as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def byte_classes(self) -> np.ndarray:
        """Return the class of the character that each byte belongs to. Invalid UTF-8 bytes are classified as OTHER."""
        ascii_classes = (
            _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(self.octets >= 128)
        if len(non_ascii):
            characters = (
                self.octets[non_ascii].tobytes().decode(errors="surrogateescape")
            )
            # Each invalid UTF-8 byte is replaced with a question mark here.
            code_points = np.frombuffer(
                characters.encode("utf-32-le", errors="replace"), "<u4"
            )
            unique_code_points = np.flatnonzero(np.bincount(code_points))
            class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
            class_lookup[unique_code_points] = _classify_code_points(unique_code_points)
            byte_widths = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            classes[non_ascii] = np.repeat(class_lookup[code_points], byte_widths)
        return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, whose Unicode tables may differ from Python's."""
    classes = np.full(len(code_points), OTHER, np.uint8)
    characters = "".join(map(chr, code_points))
    for char_class, pattern in _CLASS_PATTERNS.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[np.searchsorted(code_points, [ord(char) for char in matched_chars])] = (
            char_class
        )
    return classes


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices, each with a total size below ``limit`` plus the size of one row."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of a string array."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def expand_list_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is many times faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
