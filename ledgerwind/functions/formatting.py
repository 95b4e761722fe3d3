"""Number formatting for reports. Nulls are formatted as ``n/a``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit

from ledgerwind.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "n/a"


def format_count(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators, such as ``12,345``."""
    return _or_not_available(format_number(number, 0))


def format_amount(number: ColumnOrName) -> Column:
    """Format a number with two decimal places, such as ``4.50``."""
    return _or_not_available(as_column(number).try_cast("decimal(38,2)").cast("string"))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage rounded half up to one decimal place, such as ``37.0%``."""
    # Round before scaling: floating-point error from multiplying by 100 can change how ties are rounded.
    percent = (as_column(fraction).try_cast("decimal(30,3)") * 100).cast(
        "decimal(32,1)"
    )
    return _or_not_available(concat(percent.cast("string"), lit("%")))


def _or_not_available(text: Column) -> Column:
    return coalesce(text, lit(NOT_AVAILABLE))
