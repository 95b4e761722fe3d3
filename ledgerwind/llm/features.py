"""Sparse feature hashing for the linear text classifiers."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerwind.llm.batches import iter_slices
from ledgerwind.llm.texts import HASH_MULTIPLIER


class HashedTerms(NamedTuple):
    """Term occurrences, stored as parallel arrays of text row indices and 64-bit term hashes."""

    rows: np.ndarray
    hashes: np.ndarray


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.height
        ).astype(np.float64)


def extract_ngrams(words: HashedTerms, max_n: int) -> list[HashedTerms]:
    """Return all word n-grams of length 1 to ``max_n`` that do not cross a text boundary."""
    ngrams, hashes = [words], words.hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] * HASH_MULTIPLIER + words.hashes[offset:]
        in_same_text = words.rows[offset:] == words.rows[:-offset]
        ngrams.append(
            HashedTerms(words.rows[offset:][in_same_text], hashes[in_same_text])
        )
    return ngrams


def build_feature_matrix(
    terms: Sequence[HashedTerms], num_rows: int, bits: int
) -> SparseMatrix:
    """Hash terms into ``2**bits`` columns. Each value is the square root of the term's relative frequency in its text.

    This gives rows unit L2 norm regardless of text length and keeps frequent terms from dominating rare ones.
    """
    keys = np.concatenate(
        [
            group.rows << bits | (group.hashes >> (64 - bits)).astype(np.int64)
            for group in terms
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> bits
    return SparseMatrix(
        num_rows,
        rows,
        keys & ((1 << bits) - 1),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def iter_text_slices(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    """Split a training sample into slices to limit the memory overhead of feature extraction."""
    return (
        texts[text_slice]
        for text_slice in iter_slices(pa.array(texts, pa.large_binary()))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))
