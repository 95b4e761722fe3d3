"""Validation and normalization of manually entered text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    try_element_at,
    when,
)

from ledgerwind.functions.columns import ColumnOrName, as_column

# Strings that represent null in manually maintained files.
NULL_MARKERS = ("", "NaN", "NA", "N/A", "null")

# Validates only the start of an email address; any trailing characters are accepted.
EMAIL_PREFIX_PATTERN = r"^[^@]+@[^@]+\.[^@]"

# The lookbehind keeps matching time linear on strings with long runs of internal whitespace.
_TRIM_PATTERN = r"(?U)^\s+|(?<!\s)\s+\z"


def null_if_missing(
    text: ColumnOrName, missing: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace strings that exactly match one of the ``missing`` markers with null."""
    text = as_column(text)
    return when(~text.isin(*missing), text)


def valid_email(text: ColumnOrName) -> Column:
    """Return the string if it has a prefix of the form ``x@y.z``, otherwise null."""
    text = as_column(text)
    return when(text.rlike(EMAIL_PREFIX_PATTERN), text)


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters, so ``r&d`` becomes ``R&D``; ``initcap`` only splits on spaces."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        runs, lambda run: when(run.rlike(r"^\p{L}"), initcap(run)).otherwise(run)
    )
    return array_join(capitalized, "")


def canonical_label(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Look up the stripped text in ``synonyms`` case-insensitively, falling back to title case."""
    stripped = strip_white_space(text)
    label_map = map_from_arrays(
        lit([synonym.lower() for synonym in synonyms]).cast("array<string>"),
        lit(list(synonyms.values())).cast("array<string>"),
    )
    return coalesce(try_element_at(label_map, lower(stripped)), title_case(stripped))


def normalize_label(text: ColumnOrName, capitalize: bool = False) -> Column:
    """Trim surrounding spaces and optionally capitalize each space-separated word."""
    trimmed = trim(text)
    return initcap(trimmed) if capitalize else trimmed
