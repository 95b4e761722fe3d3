"""Small helpers for combining columns."""

import functools
import json
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def as_schema(schema: Schema) -> StructType:
    """Parse a DDL string into a ``StructType``. An existing ``StructType`` is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not treated as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def all_present(*cols: ColumnOrName) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(as_column(col).isNotNull() for col in cols)
