"""Toxicity grading using cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A single weight vector gives each text a linear score, and ordered thresholds map that score to a grade:
``P(grade > k) = sigmoid(weights . features - thresholds[k])``. Grade 0 is non-toxic. Weights are constrained
to be non-negative, so benign words cannot offset abusive ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm.batches import map_texts, struct_array, expand_struct
from ledgerwind.llm.features import (
    SparseMatrix,
    HashedTerms,
    build_feature_matrix,
    iter_text_slices,
    sigmoid,
)
from ledgerwind.llm.samples import TrainingExamples, SampleLimits, collect_examples
from ledgerwind.llm.texts import (
    build_byte_class_table,
    offsets_to_segment_ids,
    split_words,
)

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction and training hyperparameters.

    A feature is selected only if it is over ``min_lift`` times as frequent in toxic examples as in non-toxic ones.
    """

    hash_bits: int = 22
    stem_bytes: int = 5
    min_lift: float = 4.0
    l1: float = 0.05
    l2: float = 0.002
    steps: int = 600
    step_size: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with ``weights`` for the sorted feature ``columns`` and ascending grade ``thresholds``."""

    settings: ToxicitySettings
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and every grade ``k`` except the highest."""
        scores = _select_columns(
            extract_word_features(texts, self.settings), self.columns
        ).dot(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)


def train_toxicity_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "label",
    limits: SampleLimits = SampleLimits(),
    settings: ToxicitySettings = ToxicitySettings(),
    split_flags_into: int | None = None,
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of texts with ordinal labels 0, 1, 2 and so on.

    For binary labels, set ``split_flags_into`` to bin toxic examples into that many grades, using quantiles of
    how much abusive vocabulary they contain. Rows with a null label are ignored and examples are deduplicated.
    If there are no toxic examples, the model always predicts grade 0.
    """
    return fit_ordinal_regression(
        collect_examples(examples, text, label, limits), settings, split_flags_into
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Score each full text and add the toxicity columns, replacing any with the same names.

    ``severity`` is the expected grade and ``grade`` is the median (the lower on a tie). ``toxic_probability``
    is ``P(grade > 0)``, and ``toxic`` is true if it exceeds 0.5. Null and empty texts get the model's minimum
    severity. Scoring is deterministic, and empty input yields empty output.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        probs = model.exceedance(texts)
        grades = (probs > 0.5).sum(axis=1, dtype=np.int32)
        return struct_array(
            severity=probs.sum(axis=1),
            grade=grades,
            toxic_probability=probs[:, 0],
            toxic=grades > 0,
        )

    result_type = "struct<severity: double, grade: int, toxic_probability: double, toxic: boolean>"
    return expand_struct(documents, map_texts(score_batch, text, result_type))


def extract_word_features(
    texts: Sequence[bytes], settings: ToxicitySettings
) -> SparseMatrix:
    """Build hashed features from lowercased words and their prefixes, which act as stems for inflected forms."""
    words = split_words(
        [text.decode(errors="replace").lower().encode() for text in texts],
        _WORD_BYTE_CLASSES,
    )
    rows = offsets_to_segment_ids(words.offsets)
    terms = [
        HashedTerms(rows, words.hashes()),
        HashedTerms(rows, ~words.hashes(settings.stem_bytes)),
    ]
    return build_feature_matrix(terms, len(texts), settings.hash_bits)


def fit_ordinal_regression(
    examples: TrainingExamples,
    settings: ToxicitySettings,
    split_flags_into: int | None = None,
) -> ToxicityModel:
    """Fit the model by maximizing the penalized likelihood of the grades with projected Adam."""
    grades = np.maximum(examples.labels, 0)
    if not grades.any():
        return ToxicityModel(
            settings, np.empty(0, np.int64), np.empty(0), np.array([np.inf])
        )
    columns, log_lift = _select_toxic_features(examples.texts, grades > 0, settings)
    features = _vstack(
        [
            _select_columns(extract_word_features(texts, settings), columns)
            for texts in iter_text_slices(examples.texts)
        ]
    )
    # Scale features by log lift so that regularization is strongest on words whose association may be spurious.
    features = features._replace(values=features.values * log_lift[features.columns])
    if split_flags_into:
        row_sums = features.dot(np.ones(len(columns)))
        bin_edges = np.quantile(
            row_sums[grades > 0], np.arange(1, split_flags_into) / split_flags_into
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(bin_edges, row_sums), 0)

    # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
    n_features = len(columns)
    n_thresholds = grades.max()
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP)]
    )
    parameters = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(settings.steps):
        weights = parameters[:n_features]
        thresholds = np.cumsum(parameters[n_features:])
        weight_grad, threshold_grad = compute_loss_gradients(
            features, grades, weights, thresholds
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gradient = np.concatenate(
            [weight_grad + settings.l1 + settings.l2 * weights, gap_grad]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = settings.step_size * (1 - step / settings.steps)
        parameters = np.maximum(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8),
            lower_bounds,
        )

    weights = parameters[:n_features] * log_lift
    return ToxicityModel(
        settings,
        columns[weights > 0],
        weights[weights > 0],
        np.cumsum(parameters[n_features:]),
    )


def compute_loss_gradients(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood with respect to the weights and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.dot(weights)
    lower, upper = edges[grades], edges[grades + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    weight_grad = np.bincount(
        features.columns,
        features.values * (prob_above - prob_below)[features.rows],
        len(weights),
    )
    lower_terms = np.bincount(grades, prob_below + gap_term, len(edges))
    upper_terms = np.bincount(grades + 1, prob_above + gap_term, len(edges))
    return weight_grad, (lower_terms - upper_terms)[1:-1]


def _select_toxic_features(
    texts: Sequence[bytes], is_toxic: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose lift in toxic texts exceeds ``min_lift``, and ``log(lift / min_lift)`` for each."""
    doc_counts = np.zeros((2, 1 << settings.hash_bits), np.int32)
    row_offset = 0
    for chunk in iter_text_slices(texts):
        features = extract_word_features(chunk, settings)
        np.add.at(
            doc_counts,
            (is_toxic[row_offset + features.rows].astype(int), features.columns),
            1,
        )
        row_offset += len(chunk)
    columns = np.flatnonzero(doc_counts[1])
    # Additive smoothing: each feature gets a non-toxic pseudocount of 1 and a toxic one equal to the class ratio.
    class_ratio = is_toxic.sum() / max(1, (~is_toxic).sum())
    lift = (
        (doc_counts[1, columns] + class_ratio)
        / (doc_counts[0, columns] + 1)
        / class_ratio
    )
    return columns[lift > settings.min_lift], np.log(
        lift[lift > settings.min_lift] / settings.min_lift
    )


def _select_columns(features: SparseMatrix, columns: np.ndarray) -> SparseMatrix:
    """Select the given sorted columns and reindex them from 0."""
    mask = np.isin(features.columns, columns, kind="table")
    reindexed = np.searchsorted(columns, features.columns[mask])
    return SparseMatrix(
        features.height, features.rows[mask], reindexed, features.values[mask]
    )


def _vstack(blocks: Sequence[SparseMatrix]) -> SparseMatrix:
    row_offsets = np.cumsum([0, *(block.height for block in blocks)])
    rows = np.concatenate(
        [block.rows + offset for block, offset in zip(blocks, row_offsets)]
    )
    columns = np.concatenate([block.columns for block in blocks])
    return SparseMatrix(
        row_offsets[-1],
        rows,
        columns,
        np.concatenate([block.values for block in blocks]),
    )
