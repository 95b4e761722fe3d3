"""Data cleaning for missing, invalid and mistyped values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

from ledgerwind.functions.columns import Schema, all_of, as_schema, named
from ledgerwind.functions.dates import parse_date
from ledgerwind.functions.numbers import (
    nan_to_null,
    parse_double,
    parse_integer,
    round_to_decimal,
)
from ledgerwind.functions.text import NULL_MARKERS, null_if_missing
from ledgerwind.operators.joins import broadcast_if_small, lookup_join
from ledgerwind.operators.medians import exact_median
from ledgerwind.workspace import materialize

MedianFn = Callable[[DataFrame, Column], float | None]


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions such as parsing only once.

    Spark inlines a regular column's expression into every downstream filter that uses it. It does not inline
    through a generator, so the values are passed through a single-element ``explode``.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    computed_df = rows.withColumn("_computed", explode(array(values)))
    return computed_df.withColumns(
        {name: col("_computed")[name] for name in columns}
    ).drop("_computed")


def normalize_missing(
    rows: DataFrame, missing: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace NaN in double columns and the ``missing`` markers in string columns with null."""

    def normalize_column(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            return null_if_missing(value, missing)
        return nan_to_null(value) if isinstance(data_type, DoubleType) else value

    return rows.select(
        *[
            normalize_column(named(f.name), f.dataType).alias(f.name)
            for f in rows.schema
        ]
    )


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return text.try_cast(data_type)


def parse_columns(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the string columns listed in ``schema``. An invalid field becomes null without affecting the others."""
    return raw_df.select(
        *[
            parse_text(named(f.name), f.dataType).alias(f.name)
            for f in as_schema(schema)
        ]
    )


def conform_types(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns listed in ``schema``.

    Casts to integer truncate, casts to decimal round half up, and values that do not fit the type become null.
    """
    return rows.select(
        *[
            value.alias(name)
            for name, value in build_cast_expressions(rows, schema).items()
        ]
    )


def build_cast_expressions(rows: DataFrame, schema: Schema) -> dict[str, Column]:
    """Return the cast expressions used by :func:`conform_types`, keyed by column name."""

    def cast_column(name: str, data_type: DataType) -> Column:
        if isinstance(data_type, DecimalType) and isinstance(
            rows.schema[name].dataType, DoubleType
        ):
            return round_to_decimal(named(name), data_type)
        return named(name).try_cast(data_type)

    return {f.name: cast_column(f.name, f.dataType) for f in as_schema(schema)}


def impute_invalid(
    rows: DataFrame, column: str, valid: Column, median_fn: MedianFn = exact_median
) -> DataFrame:
    """Replace null, NaN and values for which ``valid`` is not true with the median of the remaining values."""
    valid_value = when(valid, nan_to_null(column))
    return rows.withColumn(
        column, coalesce(valid_value, lit(median_fn(rows, valid_value)))
    )


def impute_median(
    rows: DataFrame, column: str, median_fn: MedianFn = exact_median
) -> DataFrame:
    """Replace null and NaN with the median of all other values, including zeros and negatives."""
    return impute_invalid(rows, column, lit(True), median_fn)


def conversion_fails(conversions: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when any conversion turns a non-null value into null."""
    return ~all_of(
        col(name).isNull() | converted.isNotNull()
        for name, converted in conversions.items()
    )


def cast_or_drop_batches(
    rows: DataFrame, conversions: Mapping[str, Column], batch_key: str
) -> DataFrame:
    """Apply ``conversions``, dropping every batch (identified by ``batch_key``) in which any value fails to convert."""
    failed_batches_df = materialize(
        rows.filter(conversion_fails(conversions)).select(batch_key).distinct()
    )
    valid_df = lookup_join(
        rows,
        broadcast_if_small(failed_batches_df),
        [batch_key],
        "left_anti",
        nulls_match=True,
    )
    return valid_df.withColumns(dict(conversions))
