"""Tests for column functions on typical values and edge cases."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.types import DecimalType

from ledgerwind.functions import dates, formatting, geo, numbers, text
from ledgerwind.values import create_dataframe
from tests.awkward_tables import HUGE_NUMBERS, INFINITY, NAN, NUMBERS
from tests.support import collect_rows

END_OF_DAY = datetime(2025, 6, 1, 23, 59, 59, 999999, tzinfo=UTC)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)


def department(label):
    return text.canonical_label(label, {"HR": "Human Resources"})


CASES = [
    (
        text.null_if_missing,
        "string",
        {"": None, "N/A": None, "n/a": "n/a", " NA": " NA"},
    ),
    (
        text.valid_email,
        "string",
        {"a@b.c@d": "a@b.c@d", "a b@c.d": "a b@c.d", "@a@b.c": None, "a@b.": None},
    ),
    (text.strip_white_space, "string", {"  a \t b\t\n": "a \t b", " ": ""}),
    (
        text.title_case,
        "string",
        {
            "r&d dept-x": "R&D Dept-X",
            "2ND line": "2Nd Line",
            "éTUDES": "Études",
            "": "",
        },
    ),
    (department, "string", {" hr\t": "Human Resources", "h r": "H R", "  ": ""}),
    (text.normalize_label, "string", {" GIFT-CARD\t ": "GIFT-CARD\t"}),
    (numbers.nan_to_null, "double", {NAN: None, INFINITY: INFINITY}),
    (numbers.finite, "double", {NAN: None, -INFINITY: None, -2.0: -2.0}),
    (
        numbers.parse_integer,
        "string",
        {" +7 ": 7, "7.0": None, "7\n": None, "1,204": None, str(2**63): None},
    ),
    (
        numbers.parse_double,
        "string",
        {"-Infinity": -INFINITY, "1.0E7": 1e7, "1d": None, "inf": None},
    ),
    (
        numbers.parse_finite,
        "string",
        {" .5 ": 0.5, "5.": 5.0, "1e999": None, "NaN": None, "0x10": None},
    ),
    (
        numbers.parse_count,
        "string",
        {"10,000+": 10000, "Free": None, "1M+": None, "+": None},
    ),
    (
        numbers.parse_price,
        "string",
        {"$4.99": 4.99, "0": 0.0, "$$4.99": None, "€1": None},
    ),
    (numbers.kelvin_to_celsius, "double", {301.14: 27.99, 0.0: -273.15}),
    (numbers.non_negative_int, "double", {2.5: 2, 3.5: 4, -1.2: 0}),
    (
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    ),
    (
        dates.parse_timestamp,
        "string",
        {
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            "2025-03-09": None,
            "2025-03-09 24:00:00": None,
        },
    ),
    (
        dates.epoch_to_utc,
        "bigint",
        {60: datetime(1970, 1, 1, 0, 1, tzinfo=UTC), 2**62: None},
    ),
    (
        dates.utc_date,
        "timestamp",
        {END_OF_DAY: date(2025, 6, 1), BEFORE_EPOCH: date(1969, 12, 31)},
    ),
    (dates.utc_midnight, "timestamp", {END_OF_DAY: datetime(2025, 6, 1, tzinfo=UTC)}),
]
FORMAT_CASES = [
    (formatting.format_count, {1234567.0: "1,234,567", 0.0: "0"}),
    (formatting.format_amount, {4.5: "4.50", -0.185: "-0.19"}),
    (
        formatting.format_percent,
        {0.37: "37.0%", 0.0: "0.0%", 1.0: "100.0%", 201 / 400: "50.3%", 1 / 16: "6.3%"},
    ),
]


def apply(spark, function, sql_type, inputs):
    df = create_dataframe(spark, [(value,) for value in inputs], f"value {sql_type}")
    return [
        result for (result,) in collect_rows(df.select(function("value")), ordered=True)
    ]


@pytest.mark.parametrize(("function", "sql_type", "expected"), CASES)
def test_function_returns_expected_values_and_preserves_null(
    spark, function, sql_type, expected
):
    assert apply(spark, function, sql_type, [*expected, None]) == [
        *expected.values(),
        None,
    ]


@pytest.mark.parametrize(("function", "expected"), FORMAT_CASES)
def test_formats_numbers_and_renders_null_as_na(spark, function, expected):
    assert apply(spark, function, "double", [*expected, None]) == [
        *expected.values(),
        "n/a",
    ]


def test_format_percent_rounds_half_up(spark):
    formatted = apply(
        spark,
        formatting.format_percent,
        "double",
        [(2 * n - 1) / 2000 for n in range(1, 1001)],
    )
    assert formatted == [f"{n // 10}.{n % 10}%" for n in range(1, 1001)]


@pytest.mark.parametrize(
    "kind", [DecimalType(10, 2), DecimalType(5, 0), DecimalType(38, 4)]
)
def test_round_to_decimal_matches_try_cast(spark, kind):
    rng = random.Random(1)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(18), rng.randrange(6))
        for _ in range(5000)
    ]
    amounts += NUMBERS + HUGE_NUMBERS
    actual = apply(
        spark, lambda value: numbers.round_to_decimal(value, kind), "double", amounts
    )
    assert actual == apply(
        spark, lambda value: col(value).try_cast(kind), "double", amounts
    )


def test_duration_truncates_timestamps_to_seconds(spark):
    start = timestamp_micros(lit(999_999))
    end = timestamp_micros(lit(30_000_000))
    durations_df = spark.range(1).select(
        dates.duration_minutes(start, end), dates.duration_minutes(end, start)
    )
    assert collect_rows(durations_df) == [(0.5, -0.5)]


def test_weeks_start_on_monday(spark):
    sunday, monday = dates.future_dates(lit(date(2025, 5, 31)), 2)
    features = [
        *dates.calendar_features(sunday).values(),
        *dates.calendar_features(monday).values(),
    ]
    assert collect_rows(spark.range(1).select(*features)) == [(6, 6, 0, 6)]


def test_points_put_longitude_first(spark):
    coords_df = create_dataframe(
        spark,
        [({"lon": 73.8, "lat": -18.5},), (None,)],
        "coord struct<lon double, lat double>",
    )
    points_df = coords_df.select(
        geo.geojson_point("coord"), geo.ewkt_point("coord.lon", "coord.lat")
    )
    assert points_df.collect() == [
        (("Point", [73.8, -18.5]), "SRID=4326;POINT(73.8 -18.5)"),
        (None, None),
    ]
