"""Utilities for representing a batch of texts as flat arrays of words or code points.

Throughout this module, ``offsets[i]:offsets[i + 1]`` is the segment of a flat array that belongs to text ``i``.
"""

import functools
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as byte ranges of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int32)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        spans = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(self.data)],
        )
        return spans.filter(np.tile([False, True], len(self.starts)))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word, optionally truncated to ``max_bytes``."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        powers, inverse_powers = _hash_multiplier_powers(len(self.data).bit_length())
        prefix_sums = np.cumsum(self.data * powers[: len(self.data)])
        hashes = (
            prefix_sums[ends - 1] - prefix_sums[self.starts - 1]
        ) * inverse_powers[self.starts - 1]
        return (hashes ^ hashes >> 32) * HASH_MULTIPLIER


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def split_words(
    texts: Sequence[bytes], class_table: bytes, split_on: tuple[int, int] | None = None
) -> WordSpans:
    """Split texts into words at delimiters (class 0, which must include the space) and byte class transitions.

    If ``split_on`` is given, only delimiters and transitions from its first class to its second cause a split.
    """
    joined = b" ".join([b"", *texts, b""])
    classes = np.frombuffer(joined.translate(class_table), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_boundary = before != after
    if split_on:
        is_boundary &= (
            (before == 0)
            | (after == 0)
            | ((before == split_on[0]) & (after == split_on[1]))
        )
    starts = np.flatnonzero(is_boundary & (after != 0)) + 1
    ends = np.flatnonzero(is_boundary & (before != 0)) + 1
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return WordSpans(np.frombuffer(joined, np.uint8), starts, ends, offsets)


def decode_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into a flat code point array and its offsets. Invalid UTF-8 is replaced with U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in decoded])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(ends - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, starts[range_ids] + np.arange(offsets[-1]) - offsets[range_ids]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])


@functools.lru_cache(maxsize=2)
def _hash_multiplier_powers(size_bits: int) -> list[np.ndarray]:
    """Return the first ``2**size_bits`` powers of the multiplier and of its inverse, modulo 2**64."""
    return [
        np.cumprod(
            np.full(1 << size_bits, pow(int(HASH_MULTIPLIER), sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    ]
