"""Fuzz the strict JSON parser against Python's json module using synthetic type mismatches and malformed input."""

import json
import random

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from ledgerwind.functions.columns import as_schema
from ledgerwind.operators.documents import parse_documents
from ledgerwind.values import create_dataframe
from tests.support import collect_rows

SCHEMA = "count bigint, inner struct<size double, word string>, list array<struct<count bigint, word string>>"
SCALARS = [None, True, 0, -12, 2.5, "", "7", "true", "a b", '{"count": 1}', "é\n😀"]
PYTHON_TYPES = {LongType: (int,), DoubleType: (int, float), StringType: (str,)}


def random_json_value(rng, depth=0):
    kind = rng.randrange(4) if depth < 3 else 0
    if kind == 2:
        return [random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if kind == 3:
        field_names = rng.sample(
            ["count", "inner", "list", "word", "size", "closed", "content"],
            rng.randrange(4),
        )
        return {name: random_json_value(rng, depth + 1) for name in field_names}
    return rng.choice(SCALARS)


def random_value_for_type(rng, data_type):
    if rng.random() < 0.15:
        return random_json_value(rng)
    if isinstance(data_type, StructType):
        return {
            f.name: random_value_for_type(rng, f.dataType)
            for f in rng.sample(data_type.fields, len(data_type))
        }
    if isinstance(data_type, ArrayType):
        return [
            random_value_for_type(rng, data_type.elementType)
            for _ in range(rng.randrange(3))
        ]
    return rng.choice(
        [value for value in SCALARS if type(value) in PYTHON_TYPES[type(data_type)]]
    )


def maybe_corrupt(rng, text):
    pos = rng.randrange(len(text) + 1)
    mutations = [
        text[:pos],
        text[:pos] + text[pos + 1 :],
        text[:pos] + rng.choice('{}[],:"\\\n x') + text[pos:],
    ]
    with_trailing_text = text + rng.choice(
        [',"cod":200', ',"closed":true} x', ',"content":{}']
    )
    with_duplicate_key = f'{text[:-1]}, "{rng.choice(["count", "inner", "list"])}": {json.dumps(random_json_value(rng))}}}'
    return rng.choice([text] * 4 + mutations + [with_trailing_text, with_duplicate_key])


def conform_to_schema(value, data_type):
    if isinstance(data_type, StructType):
        return (
            {
                f.name: conform_to_schema(value.get(f.name), f.dataType)
                for f in data_type
            }
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_schema(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    return value if type(value) in PYTHON_TYPES[type(data_type)] else None


def reference_parse(text, schema):
    try:
        return conform_to_schema(json.loads(text), schema)
    except ValueError:
        return None


def test_parse_documents_matches_python_json(spark):
    rng, schema = random.Random(11), as_schema(SCHEMA)
    json_strings = [
        maybe_corrupt(
            rng, json.dumps(random_value_for_type(rng, schema), ensure_ascii=False)
        )
        for _ in range(30_000)
    ]
    parsed_df = parse_documents(
        create_dataframe(spark, [(text,) for text in json_strings], "text string"),
        "text",
        schema,
        "doc",
    )
    mismatches = [
        (text, doc)
        for text, doc in collect_rows(parsed_df, ordered=True)
        if doc != reference_parse(text, schema)
    ]
    assert sorted(mismatches, key=lambda pair: len(pair[0])) == []
