"""Document fingerprinting using closed syncmers (Edgar, 2021).

A k-mer (``k`` consecutive code points) is an anchor if its minimum-hash s-mer (substring of ``s`` code points)
is its first or last. Selection depends only on the k-mer itself, so an edit affects only the anchors it
overlaps. About ``2 / (k - s + 1)`` of all k-mers are selected, and every window of ``2k - s - 1`` code points
contains at least one.

A fingerprint stores the anchors in order, five bytes each: the gap from the previous anchor and a hash.
If half of a text could contain no anchor, progressively finer scales with shorter anchors are appended, each
preceded by five zero bytes. Two fingerprints are compared at their finest shared scale.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerwind.functions.columns import ColumnOrName
from ledgerwind.llm.batches import to_utf8_bytes, map_texts, prepare_workers
from ledgerwind.llm.texts import HASH_MULTIPLIER, decode_code_points

ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])

# Several arrays use eight bytes per code point; this slice size keeps them in the CPU cache.
_SLICE_BYTES = 1 << 16
_SCALE_SEPARATOR = bytes(ANCHOR_DTYPE.itemsize)
_PASSAGES_SCHEMA = (
    "array<struct<left_start: bigint, right_start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the anchor (k-mer) length ``k`` and the s-mer length ``s``, in code points."""

    k: int = 24
    s: int = 6

    def __post_init__(self) -> None:
        if self.s < 1 or not 1 <= self.k - self.s <= 255:
            raise ValueError("s must be positive, and k must exceed it by 1 to 255")

    def scales(self) -> list["Syncmers"]:
        """Return this scale and all finer ones, halving both lengths until ``k`` is 2."""
        if self.k == 2:
            return [self]
        return [self, *Syncmers((self.k + 1) // 2, max(1, self.s // 2)).scales()]

    def fingerprints(
        self, texts: Sequence[bytes], finer_scales: Sequence["Syncmers"] = ()
    ) -> pa.Array:
        """Fingerprint each text, appending ``finer_scales`` as needed to guarantee an anchor in each half.

        If a text has no anchor at a given scale, the whole text is used as a single anchor.
        """
        code_points, offsets = decode_code_points(texts)
        starts, hashes = self._closed_syncmers(code_points)
        first = np.searchsorted(starts, offsets[:-1])
        end = np.searchsorted(starts, offsets[1:] - self.k, "right")
        anchors = np.empty(len(starts), ANCHOR_DTYPE)
        anchors["hash"], anchors["gap"] = hashes, np.diff(starts, prepend=0)
        leading = first[first < end]
        anchors["gap"][leading] = starts[leading] - offsets[:-1][first < end]
        results = [
            anchors[low:high].tobytes() or _whole_text_anchor(text)
            for text, low, high in zip(texts, first, end)
        ]
        short_indices = np.flatnonzero(np.diff(offsets) // 2 < 2 * self.k - self.s - 1)
        if finer_scales and len(short_indices):
            finer_fingerprints = finer_scales[0].fingerprints(
                [texts[i] for i in short_indices], finer_scales[1:]
            )
            for i, packed in zip(short_indices, finer_fingerprints.to_pylist()):
                results[i] += _SCALE_SEPARATOR + packed
        return pa.array(results, pa.binary())

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the s-mer starting at each position."""
        hashes = np.zeros(max(0, len(code_points) - self.s + 1), np.uint64)
        for offset in range(self.s):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return (hashes >> 32).astype(np.uint32)

    def _closed_syncmers(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the closed syncmers."""
        smer_hashes = self.inner_hashes(code_points)
        span = self.k - self.s
        window_min, covered = smer_hashes, 0
        while covered < span:
            step = min(covered + 1, span - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        starts = np.flatnonzero(
            np.minimum(smer_hashes[:-span], smer_hashes[span:]) == window_min
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, span, self.s), span]:
            hashes = (hashes ^ smer_hashes[starts + offset]) * HASH_MULTIPLIER
        return starts, hashes >> 32


def add_fingerprints(
    documents: DataFrame, text: str = "text", syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. All rows are preserved, and empty input yields empty output."""
    return documents.withColumn("fingerprint", compute_fingerprint(text, syncmers))


def compute_fingerprint(text: ColumnOrName, syncmers: Syncmers = Syncmers()) -> Column:
    """Compute a deterministic binary fingerprint of a full text of any length. Null is treated as empty text."""
    finer_scales = syncmers.scales()[1:]
    return map_texts(
        lambda texts: syncmers.fingerprints(texts, finer_scales),
        text,
        "binary",
        size=_SLICE_BYTES,
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of anchors matched by :func:`match_anchors`: 1 for equal inputs, 0 if either is null."""

    def compute_similarity(left_fp: bytes, right_fp: bytes) -> float:
        _, left_fp, right_fp = _finest_shared_scale(left_fp, right_fp)
        return (
            2
            * ANCHOR_DTYPE.itemsize
            * len(match_anchors(left_fp, right_fp)[0])
            / max(1, len(left_fp) + len(right_fp))
        )

    return _apply_pairwise_udf(compute_similarity, left, right, "double")


def find_shared_passages(
    left: ColumnOrName, right: ColumnOrName, syncmers: Syncmers = Syncmers()
) -> Column:
    """Find passages shared by two fingerprinted texts, as ``(left_start, right_start, length)`` in code points.

    A passage is a chain of adjacent or overlapping matched anchors, so it may miss up to ``k - s`` at each end.
    """
    anchor_lengths = [scale.k for scale in syncmers.scales()]

    def find_passages(left_fp: bytes, right_fp: bytes) -> list[tuple[int, int, int]]:
        scale, left_fp, right_fp = _finest_shared_scale(left_fp, right_fp)
        left_pos, right_pos = match_anchors(left_fp, right_fp)
        breaks = (
            np.flatnonzero(
                (np.diff(left_pos) > anchor_lengths[scale])
                | (np.diff(left_pos - right_pos) != 0)
            )
            + 1
        )
        chains = zip(np.split(left_pos, breaks), np.split(right_pos, breaks))
        return [
            (lhs[0], rhs[0], lhs[-1] - lhs[0] + anchor_lengths[scale])
            for lhs, rhs in chains
            if len(lhs)
        ]

    return _apply_pairwise_udf(find_passages, left, right, _PASSAGES_SCHEMA)


def match_anchors(left: bytes, right: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right positions of matching, consistently aligned anchors at a single scale.

    The n-th occurrence of an anchor is matched to its n-th occurrence on the other side, so repetitive texts
    add no extra cost. To filter out spurious matches, a pair is kept only if its displacement is zero or equal
    to that of an adjacent pair.
    """
    (left_pos, left_keys), (right_pos, right_keys) = _index_anchor_occurrences(
        left
    ), _index_anchor_occurrences(right)
    if not len(right_keys):
        return left_pos[:0], right_pos
    right_indices = np.searchsorted(right_keys, left_keys).clip(max=len(right_keys) - 1)
    matched = np.flatnonzero(right_keys[right_indices] == left_keys)
    matched = matched[np.argsort(left_pos[matched])]
    left_pos = left_pos[matched]
    right_pos = right_pos[right_indices[matched]]
    displacement = left_pos - right_pos
    is_aligned = displacement == 0
    same_as_next = displacement[1:] == displacement[:-1]
    is_aligned[1:] |= same_as_next
    is_aligned[:-1] |= same_as_next
    return left_pos[is_aligned], right_pos[is_aligned]


def _finest_shared_scale(left: bytes, right: bytes) -> tuple[int, bytes, bytes]:
    """Return the index of the finest shared scale and each fingerprint's anchors at that scale."""
    shared = list(zip(_split_scales(left), _split_scales(right)))
    return len(shared) - 1, *shared[-1]


def _split_scales(packed: bytes) -> list[bytes]:
    """Split a fingerprint by scale. Only a scale's first anchor can have a zero gap, so later ones are separators."""
    scales, entry_size = [], ANCHOR_DTYPE.itemsize
    while end := entry_size * (packed[entry_size::entry_size].find(0) + 1):
        scales.append(packed[:end])
        packed = packed[end + entry_size :]
    return [*scales, packed]


def _index_anchor_occurrences(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and keys, sorted by key. Each key packs a hash and its zero-based occurrence index."""
    anchors = np.frombuffer(packed, ANCHOR_DTYPE)
    sorted_entries = np.sort(
        anchors["hash"].astype(np.int64) << 31 | anchors["gap"].cumsum(dtype=np.int64)
    )
    positions = sorted_entries & 0x7FFFFFFF
    hashes = sorted_entries - positions
    return positions, hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes)


def _whole_text_anchor(text: bytes) -> bytes:
    return np.array([(0, xxhash.xxh32_intdigest(text))], ANCHOR_DTYPE).tobytes()


def _apply_pairwise_udf(
    func: Callable[[bytes, bytes], object],
    left: ColumnOrName,
    right: ColumnOrName,
    return_type: str,
) -> Column:
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, to_utf8_bytes(left_batch), to_utf8_bytes(right_batch))),
            arrow_type,
        )

    return arrow_udf(apply, return_type)(left, right)
