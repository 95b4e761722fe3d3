"""Test order batch loads against a row-by-row reference. All customers, products and orders are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from ledgerwind import settings
from ledgerwind.operators import duplicates
from ledgerwind.plans.orders import batches, schema
from ledgerwind.values import create_dataframe
from tests.support import collect_rows, count_input_rows, count_shuffled_rows

LINES_SCHEMA = "order_id bigint, line_number int, product_id bigint, quantity double, unit_price double"


def make_batch(spark, lines_df):
    orders = [(n, 1, datetime(1998, 1, 1), "F", "2-HIGH", None) for n in range(8)]
    return batches.Batch(
        create_dataframe(spark, [(1, "A")], schema.TABLES["customers"]),
        create_dataframe(
            spark,
            [(1, "Pen", 2.0), (2, "Ink", 3.0)],
            "product_id bigint, name string, base_price double",
        ),
        create_dataframe(spark, orders, schema.TABLES["orders"]),
        lines_df,
        schema.channels(spark),
        schema.payment_methods(spark),
    )


def generate_order_lines(spark, row_count):
    columns = (
        "id % 8 order_id",
        "int(id) line_number",
        "id % 2 + 1 product_id",
        "1d quantity",
        "5d unit_price",
    )
    return spark.range(row_count).selectExpr(*columns)


def test_load_with_hot_and_null_keys_matches_sequential_reference(
    spark, tmp_path, configure, monkeypatch
):
    configure({settings.MAX_GROUP_ROWS: "10"})
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 20)
    rng = random.Random(1)
    target = str(tmp_path)
    expected_loaded = {}
    expected_rejected = Counter()
    for batch_id, hot_keys in enumerate(
        [[(1, 1), (None, 1)], [(1, 1), (2, 77)]], start=1
    ):
        keys = hot_keys * 60 + [
            (rng.randrange(9), rng.randrange(6)) for _ in range(100)
        ]
        value_choices = [1, 2, 3], [None, 1.2, 1.9, 2.0], [None, 3.0, 4.0]
        lines = [(*key, *map(rng.choice, value_choices)) for key in keys]
        batches.append_batch(
            make_batch(spark, create_dataframe(spark, lines, LINES_SCHEMA)),
            batch_id,
            target,
        )
        typed_lines = [(*line[:3], line[3] and int(line[3]), line[4]) for line in lines]
        for line in sorted(
            typed_lines, key=lambda line: [(value is None, value) for value in line]
        ):
            if line[0] is None:
                expected_rejected[batch_id, "not_null", *line] += 1
            elif line[0] == 8 or line[2] == 3:
                expected_rejected[batch_id, "foreign_key", *line] += 1
            elif line[:2] in expected_loaded:
                expected_rejected[batch_id, "duplicate", *line] += 1
            else:
                expected_loaded[line[:2]] = (
                    *line,
                    line[3] and line[4] and line[3] * line[4],
                    batch_id,
                )

    columns = ["order_id", "line_number", "product_id", "quantity", "unit_price"]
    loaded_df = batches.stored_table(spark, target, "order_lines").read()
    assert collect_rows(loaded_df.select(*columns, "line_total", "batch")) == sorted(
        expected_loaded.values()
    )
    actual_rejected = Counter()
    for row in batches.rejected_table(spark, target, "order_lines").read().collect():
        *ids, quantity, price = map(json.loads(row.offered).get, columns)
        actual_rejected[
            row.batch, row.rule, *ids, quantity and int(quantity), price
        ] += 1
    assert actual_rejected == expected_rejected


def test_batch_shuffles_each_line_once(spark, tmp_path):
    batch = make_batch(spark, generate_order_lines(spark, 5000))
    target = str(tmp_path)
    assert (
        count_shuffled_rows(spark, lambda: batches.append_batch(batch, 1, target))
        < 1.2 * 5000
    )
    assert batches.stored_table(spark, target, "order_lines").read().count() == 5000


def test_batch_sizing_and_hot_key_detection_share_one_scan(spark, tmp_path):
    # Nearly all lines are filtered out, so two source scans dominate the input row count: one to plan and one to load.
    batch = make_batch(
        spark, generate_order_lines(spark, 5000).filter("line_number % 500 = 0")
    )
    target = str(tmp_path)
    assert (
        2 * 5000
        <= count_input_rows(spark, lambda: batches.append_batch(batch, 1, target))
        < 2.2 * 5000
    )
    assert batches.stored_table(spark, target, "order_lines").read().count() == 10


def test_batch_without_lines_reports_no_loaded_or_rejected_lines(spark, tmp_path):
    batches.append_batch(
        make_batch(spark, create_dataframe(spark, [], LINES_SCHEMA)), 1, str(tmp_path)
    )
    assert collect_rows(batches.batch_summary(spark, str(tmp_path))) == [
        (1, "customers", "loaded", 1, None),
        (1, "orders", "loaded", 8, None),
        (1, "products", "loaded", 2, None),
    ]
