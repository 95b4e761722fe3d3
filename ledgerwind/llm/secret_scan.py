"""Secret detection and redaction using only Spark built-in functions.

Regex rules detect credential assignments, access key ids and long hexadecimal strings. For other secrets, two
character-level first-order Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged if it is much more likely under the first model than the second.

Scanning is one expression per row, so texts are never shuffled.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ledgerwind.functions.columns import ColumnOrName, array_literal, as_column

SECRET_KINDS = ("assign", "access", "hex", "random")
RULE_BASED_KINDS = SECRET_KINDS[:3]
REDACTION_PLACEHOLDER = "<REDACTED>"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
# State 0 is the start of a token, followed by one state per alphabet character.
_NUM_STATES = len(_ALPHABET) + 1
_CHAR_CLASS_BY_STATE = [
    None,
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
]
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition, in row-major order.

    A token of at least ``min_length`` characters is flagged as a secret if its ratios sum to at least ``threshold``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    threshold: float = 8.0


def train_secret_model(
    samples: DataFrame, token: str = "token", label: str = "is_secret"
) -> SecretModel:
    """Train on the transition counts of all labelled tokens. Only two fixed-size count tables are collected.

    Rows with a null token or label are ignored, as are characters outside the token alphabet. Duplicate rows
    count each time. If either class has no samples, the model flags nothing and only the regex rules apply.
    """
    transitions_df = samples.select(
        col(label).cast("boolean").alias("secret"),
        explode(_transition_indices(col(token))),
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in (
        transitions_df.dropna().groupBy(*transitions_df.columns).count().collect()
    ):
        counts[is_secret][divmod(transition, _NUM_STATES)] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * _NUM_STATES**2)
    prob_pairs = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(
            round(math.log(secret_prob / identifier_prob), 3)
            for secret_prob, identifier_prob in prob_pairs
        )
    )


def scan_secrets(
    documents: DataFrame, model: SecretModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite a ``secrets`` column with the result of :func:`find_secret_spans`. All rows are preserved."""
    return documents.withColumn("secrets", find_secret_spans(text, model))


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    text: str = "text",
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``.

    All rows and other columns are preserved. Texts with no secrets, including null and empty ones, are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        clean_segments = _evaluate_once(
            split(text, ""), lambda characters: _text_outside_spans(spans, characters)
        )
        return when(size(spans) > 0, array_join(clean_segments, placeholder)).otherwise(
            col(text)
        )

    return documents.withColumn(
        text, _evaluate_once(find_secret_spans(text, model), redact_spans)
    )


def find_secret_spans(text: ColumnOrName, model: SecretModel) -> Column:
    """Return all secrets in a text as ``(start, end, kind)`` spans, with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by ``SECRET_KINDS`` order. Spans of the same kind never overlap, and a ``random``
    span is dropped if a rule-based span covers it. Null and empty texts return an empty array.
    """
    text = coalesce(as_column(text), lit(""))
    candidate_pattern = f"[{_ALPHABET}]{{{model.min_length},}}={{0,2}}"
    all_spans = concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, _has_min_value_length),
        _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", _HEX_PATTERN),
        _find_match_spans(
            text,
            "random",
            candidate_pattern,
            lambda token: log_likelihood_ratio(token, model) >= model.threshold,
        ),
    )

    def drop_covered_spans(spans: Column) -> Column:
        def make_span_filter(max_ends: Column) -> Callable[[Column, Column], Column]:
            return lambda span, i: (span.kind != "random") | (
                span.end > zeroifnull(get(max_ends, i - 1))
            )

        return _evaluate_once(
            _prefix_scan(spans.end, greatest),
            lambda max_ends: F.filter(spans, make_span_filter(max_ends)),
        )

    return transform(
        _evaluate_once(sort_array(all_spans), drop_covered_spans),
        lambda span: span.dropFields("rank"),
    )


def log_likelihood_ratio(token: ColumnOrName, model: SecretModel) -> Column:
    """Return the natural log of the token's likelihood ratio, random string vs. identifier."""
    log_ratios = array_literal(model.log_ratios, "double")
    return aggregate(
        _transition_indices(as_column(token)),
        lit(0.0),
        lambda acc, transition: acc + get(log_ratios, transition),
    )


def _transition_indices(token: Column) -> Column:
    """Return the flat index of the (previous state, current state) transition for each character."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: zeroifnull(get(states, i - 1)) * _NUM_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return _evaluate_once(
        transform(characters, lambda character: position(character, lit(_ALPHABET))),
        encode_transitions,
    )


def _estimate_transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Estimate transition probabilities, interpolated with character-class probabilities so that none is zero."""
    char_states = range(1, _NUM_STATES)
    class_counts = Counter(
        {
            (src_class, dst_class): 1
            for src_class in (None, *_CHAR_CLASSES)
            for dst_class in _CHAR_CLASSES
        }
    )
    for (src, dst), count in counts.items():
        class_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]] += count

    probabilities = []
    for src in range(_NUM_STATES):
        state_total = sum(counts[src, dst] for dst in char_states)
        class_total = sum(
            class_counts[_CHAR_CLASS_BY_STATE[src], char_class]
            for char_class in _CHAR_CLASSES
        )
        # A character outside the alphabet is evidence for neither model.
        probabilities.append(1.0)
        for dst in char_states:
            class_prob = (
                class_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]]
                / class_total
                / len(_CHAR_CLASS_BY_STATE[dst])
            )
            char_prob = (counts[src, dst] + _NUM_STATES * class_prob) / (
                state_total + _NUM_STATES
            )
            probabilities.append(
                (1 - _CLASS_WEIGHT) * char_prob + _CLASS_WEIGHT * class_prob
            )
    return probabilities


def _has_min_value_length(match: Column) -> Column:
    """Check the assigned value's length after matching, so that a too-short assignment still consumes its text."""
    return (
        length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            predicate(match),
            struct(*[value.alias(name) for name, value in fields.items()]),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            _prefix_scan(offset_deltas, lambda left, right: left + right),
            build_span,
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(array())

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _text_outside_spans(spans: Column, characters: Column) -> Column:
    """Return the text segments before, between and after the sorted spans."""
    starts = concat(array(lit(0)), _prefix_scan(spans.end, greatest))
    ends = concat(spans.start, array(size(characters)))

    def extract_segment(start: Column, end: Column) -> Column:
        return when(
            start <= end, array_join(F.slice(characters, start + 1, end - start), "")
        )

    return zip_with(starts, ends, extract_segment)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative integers by stride doubling; appending one at a time is quadratic."""

    def apply_scan_step(acc: Column, stride: Column) -> Column:
        combined = transform(
            acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride)))
        )
        return when(stride < size(acc), combined).otherwise(acc)

    return aggregate(
        array_literal((1 << power for power in range(31)), "int"),
        values.cast("array<int>"),
        apply_scan_step,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inside a lambda, Spark would recompute it for each element."""
    return transform(array(value), func)[0]
