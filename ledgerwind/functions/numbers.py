"""Numeric parsing and conversion. Values that cannot be converted become null instead of failing the job."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    replace,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerwind.functions.columns import ColumnOrName, as_column

KELVIN_AT_ZERO_CELSIUS = 273.15

# Validate strings before casting, since Spark also accepts forms such as '1d', '0x1p3' or a trailing tab.
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

# Decimals with up to this many significant digits round-trip through a double without loss.
_EXACT_DIGITS = 15


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other value."""
    return nanvl(number, lit(None).cast("double"))


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string of digits as a 64-bit integer, allowing a sign and surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double, allowing a sign, exponent and surrounding spaces. Also accepts ``NaN`` and ``Infinity``."""
    text = as_column(text)
    return when(
        text.rlike(_DECIMAL_PATTERN) | text.isin(*_NON_FINITE_LITERALS),
        text.try_cast("double"),
    )


def parse_finite(text: ColumnOrName) -> Column:
    """Like :func:`parse_double`, but return null for non-finite values."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count such as ``10,000+``, ignoring commas and plus signs."""
    return parse_integer(replace(replace(text, lit("+")), lit(",")))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price with an optional leading dollar sign."""
    return parse_finite(regexp_replace(text, r"^\$", ""))


def round_to_decimal(number: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Round a double half up to ``decimal_type``, returning null on NaN or overflow.

    The result matches Spark's cast, which formats every double as a string. As a fast path, values that need no
    rounding (nearly all monetary amounts) are converted via their unscaled integer value, such as cents.
    """
    number = as_column(number)
    factor = 10**decimal_type.scale
    unscaled = rint(number * factor)
    is_exact = (F.abs(unscaled) < 10**_EXACT_DIGITS) & (unscaled / factor == number)
    exact_decimal = unscaled.cast("bigint").cast(DecimalType(_EXACT_DIGITS, 0)) * lit(
        Decimal(1) / factor
    )
    return when(is_exact, exact_decimal.try_cast(decimal_type)).otherwise(
        number.try_cast(decimal_type)
    )


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by unit price, returning null if either is null."""
    return as_column(quantity) * as_column(unit_price)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    """Convert Kelvin to Celsius, rounded to two decimal places."""
    return bround(as_column(kelvin) - KELVIN_AT_ZERO_CELSIUS, 2)


def non_negative_int(number: ColumnOrName) -> Column:
    """Round half to even and clamp negative values to 0. Nulls are preserved."""
    number = as_column(number)
    return when(number < 0, 0).otherwise(rint(number)).try_cast("bigint")
