"""The wrappers in which Extended JSON holds object ids, dates and numbers.

A field named ``_id`` holds an object id, and every timestamp field holds a date.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    struct,
    timestamp_micros,
    transform,
    try_multiply,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Quotes are escaped inside JSON strings, so these patterns only ever match real objects.
_WRAPPED_NUMBER_PATTERN = r'\{\s*"\$number(?:Int|Long|Double)"\s*:\s*"\+?(-?)0*(\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"\s*\}'
_INTEGRAL_DOUBLE_PATTERN = r'("\$numberDouble"\s*:\s*"[+-]?\d+)"'
_NUMERIC_DATE_PATTERN = r'"\$date"(?=\s*:\s*-?\d)'


def normalize_extended_json(text: Column, declared: StructType) -> Column:
    """The text with wrapped numbers as plain ones, so that each field has the one type in :func:`wire_type`."""
    fractional = regexp_replace(text, _INTEGRAL_DOUBLE_PATTERN, '$1.0"')
    plain = when(
        text.contains("$number"),
        regexp_replace(fractional, _WRAPPED_NUMBER_PATTERN, "$1$2"),
    ).otherwise(text)
    has_dates = TimestampType.typeName() in declared.simpleString()
    return (
        regexp_replace(plain, _NUMERIC_DATE_PATTERN, '"milliseconds"')
        if has_dates
        else plain
    )


def get_wire_type(declared: DataType, name: str = "") -> DataType:
    """The type that a simplified text has."""
    if isinstance(declared, StructType):
        return StructType(
            [StructField(f.name, get_wire_type(f.dataType, f.name)) for f in declared]
        )
    if isinstance(declared, ArrayType):
        return ArrayType(get_wire_type(declared.elementType))
    if isinstance(declared, TimestampType):
        return StructType().add("$date", StringType()).add("milliseconds", LongType())
    return (
        StructType().add("$oid", declared)
        if _is_object_id(declared, name)
        else declared
    )


def decode_extended_json(value: Column, declared: DataType, name: str = "") -> Column:
    """Turn a value of :func:`wire_type` into the declared type."""
    if get_wire_type(declared, name) == declared:
        return value
    if isinstance(declared, StructType):
        fields = [
            decode_extended_json(value[f.name], f.dataType, f.name).alias(f.name)
            for f in declared
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(declared, ArrayType):
        return transform(
            value, lambda item: decode_extended_json(item, declared.elementType)
        )
    if isinstance(declared, TimestampType):
        microseconds = try_multiply(value["milliseconds"], lit(1000))
        return coalesce(
            value["$date"].try_cast(declared), timestamp_micros(microseconds)
        )
    return value["$oid"]


def encode_extended_json(
    value: Column, declared: DataType, name: str = "", iso_dates: Collection[str] = ()
) -> Column:
    """Wrap a value for writing. Dates hold epoch milliseconds, or ISO text in the ``iso_dates`` fields."""
    if isinstance(declared, StructType):
        wrapped = struct(
            *[
                encode_extended_json(
                    value[f.name], f.dataType, f.name, iso_dates
                ).alias(f.name)
                for f in declared
            ]
        )
    elif isinstance(declared, ArrayType):
        wrapped = transform(
            value,
            lambda item: encode_extended_json(
                item, declared.elementType, iso_dates=iso_dates
            ),
        )
    elif isinstance(declared, TimestampType):
        moment = (
            value
            if name in iso_dates
            else encode_extended_json(unix_millis(value), LongType())
        )
        wrapped = struct(moment.alias("$date"))
    elif isinstance(declared, IntegralType):
        wrapper = "$numberLong" if isinstance(declared, LongType) else "$numberInt"
        wrapped = struct(value.cast("string").alias(wrapper))
    elif _is_object_id(declared, name):
        wrapped = struct(value.alias("$oid"))
    else:
        return value
    return when(value.isNotNull(), wrapped)


def _is_object_id(declared: DataType, name: str) -> bool:
    return name == "_id" and isinstance(declared, StringType)
