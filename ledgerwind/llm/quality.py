"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The updates are FTRL-Proximal (McMahan et al., 2013), whose L1 term leaves most weights at exactly zero.
Scoring is one sparse dot product per text, in a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm.batches import map_texts
from ledgerwind.llm.features import (
    SparseMatrix,
    HashedTerms,
    build_feature_matrix,
    iter_text_slices,
    extract_ngrams,
    sigmoid,
)
from ledgerwind.llm.samples import TrainingExamples, SampleLimits, collect_examples
from ledgerwind.llm.texts import (
    HASH_MULTIPLIER,
    build_byte_class_table,
    offsets_to_segment_ids,
    split_words,
)

# Tokenise into alphanumeric runs and punctuation runs; both count as words.
_WORD_BYTE_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"[\x21-\x7E]")
_REPEATED_WORD_HASH = HASH_MULTIPLIER


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for features, regularisation and the learning rate ``alpha / (beta + sqrt(squared gradients))``."""

    longest_ngram: int = 2
    hash_bits: int = 20
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, stored as non-zero ``weights`` and their feature indices in ``columns``."""

    settings: QualitySettings
    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        dense_weights = np.zeros(1 << self.settings.hash_bits)
        dense_weights[self.columns] = self.weights
        return sigmoid(
            extract_ngram_features(texts, self.settings).dot(dense_weights) + self.bias
        )


def train_quality_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "label",
    limits: SampleLimits = SampleLimits(),
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a sample of texts labelled 1 (high quality) or 0 (low quality), capped by ``limits``.

    Rows with a null label are ignored and examples are deduplicated. With no examples, every score is 0.5.
    """
    return fit_ftrl(collect_examples(examples, text, label, limits), settings)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite a ``score`` column with the probability that the full text is high quality.

    Null and empty texts are scored on the bias alone. Scores are deterministic, and empty input gives empty output.
    """
    return documents.withColumn(
        "score", map_texts(lambda texts: pa.array(model.score(texts)), text, "double")
    )


def extract_ngram_features(
    texts: Sequence[bytes], settings: QualitySettings
) -> SparseMatrix:
    """Build a sparse feature matrix of hashed, case-sensitive word n-grams.

    A word that repeats the previous one (ignoring punctuation) is replaced with a sentinel hash, so what the
    model learns about repetition generalises to unseen words.
    """
    words = split_words(texts, _WORD_BYTE_CLASSES)
    row_ids = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    alnum_indices = np.flatnonzero(
        np.frombuffer(_WORD_BYTE_CLASSES, np.uint8)[words.data[words.starts]] == 1
    )
    is_repeat = (np.diff(hashes[alnum_indices]) == 0) & (
        np.diff(row_ids[alnum_indices]) == 0
    )
    hashes[alnum_indices[1:][is_repeat]] = _REPEATED_WORD_HASH
    return build_feature_matrix(
        extract_ngrams(HashedTerms(row_ids, hashes), settings.longest_ngram),
        len(texts),
        settings.hash_bits,
    )


def fit_ftrl(examples: TrainingExamples, settings: QualitySettings) -> QualityModel:
    """Fit with one FTRL-Proximal update per example per epoch. The bias is an extra feature fixed at 1."""
    bias_column = 1 << settings.hash_bits
    feature_vectors = []
    for texts in iter_text_slices(examples.texts):
        features = extract_ngram_features(texts, settings)
        row_boundaries = np.searchsorted(features.rows, np.arange(1, features.height))
        for columns, values in zip(
            np.split(features.columns, row_boundaries),
            np.split(features.values, row_boundaries),
        ):
            feature_vectors.append(
                (
                    np.int32(np.append(columns, bias_column)),
                    np.float32(np.append(values, 1.0)),
                )
            )

    linear_terms = np.zeros(bias_column + 1)
    squared_gradients = np.zeros(bias_column + 1)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss."""
        quadratic_terms = (
            settings.beta + np.sqrt(squared_gradients[columns])
        ) / settings.alpha + settings.l2
        return (
            np.clip(linear_terms[columns], -settings.l1, settings.l1)
            - linear_terms[columns]
        ) / quadratic_terms

    for _ in range(settings.epochs):
        for (columns, values), is_positive in zip(feature_vectors, examples.labels > 0):
            weights = compute_weights(columns)
            old_sq_sum = squared_gradients[columns]
            gradient = (sigmoid(weights @ values) - is_positive) * values
            new_sq_sum = old_sq_sum + gradient**2
            linear_terms[columns] += (
                gradient
                - weights * (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha
            )
            squared_gradients[columns] = new_sq_sum

    weights = compute_weights(slice(None))
    nonzero_columns = np.flatnonzero(weights[:bias_column])
    return QualityModel(
        settings, nonzero_columns, weights[nonzero_columns], float(weights[bias_column])
    )
