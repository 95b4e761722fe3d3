"""Strict typing for parsed JSON: fields that do not match the schema become null.

Spark's parser is strict about numbers, but it coerces any value in a string field to a string, and it
drops an entire array if one element is invalid. These functions detect the few documents that may be affected
and reparse them as variants, which preserve the original types.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from ledgerwind.functions.columns import any_of

# Matches an object, array, number or boolean that the parser has coerced to a string.
_NON_STRING_JSON_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\z)'
)

_VARIANT_TYPE_PATTERNS = {
    StringType: "^STRING",
    BooleanType: "^BOOLEAN",
    IntegralType: "^BIGINT",
    NumericType: "^(BIGINT|DECIMAL|DOUBLE)",
}


def has_ambiguous_string(parsed: Column, data_type: DataType) -> Column:
    """Return true if any string in a parsed value may have been coerced from another JSON type."""
    if isinstance(data_type, StructType):
        return any_of(
            has_ambiguous_string(parsed[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return exists(
            parsed, lambda item: has_ambiguous_string(item, data_type.elementType)
        )
    return (
        parsed.rlike(_NON_STRING_JSON_PATTERN)
        if isinstance(data_type, StringType)
        else lit(False)
    )


def from_variant(value: Column, data_type: DataType) -> Column:
    """Convert a variant to ``data_type``, replacing any field or element of the wrong type with null."""
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda item: from_variant(item, data_type.elementType),
        )
    variant_type = schema_of_variant(value)
    if isinstance(data_type, StructType):
        fields = [
            from_variant(
                try_variant_get(value, f'$["{f.name}"]', "variant"), f.dataType
            ).alias(f.name)
            for f in data_type
        ]
        return when(variant_type.startswith("OBJECT"), struct(*fields))
    for type_class, pattern in _VARIANT_TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(variant_type.rlike(pattern), value.try_cast(data_type))
    raise TypeError(f"JSON has no value of type {data_type.simpleString()}")
