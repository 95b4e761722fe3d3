"""Generate small source tables of edge-case values. All names, addresses and malformed strings are synthetic."""

import json
import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwind.functions.columns import as_schema
from ledgerwind.sources.catalog import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "NA",
        "N/A",
        "null",
        "nan",
        "Unknown",
        "name",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        " padded ",
        "tab\t",
        "#hash",
        "Ünï",
        "～",
        "😀",
        "x" * 101,
        "😀" * 50,
    ),
]
NUMBERS = [None, NAN, 0.0, -0.0, -1.5, 0.004, 0.005, 0.9, 1.0, 2.675, 3.0, 19.99, 250.0]
HUGE_NUMBERS = [
    INFINITY,
    -INFINITY,
    1e30,
    99999999.994,
    99999999.995,
    2147483647.9,
    2147483648.0,
]
EMAILS = [
    None,
    "",
    "NA",
    "a@b.c",
    "A@b.c",
    " a@b.c",
    "a b@c.d",
    "a@b.c@d",
    "@a@b.c",
    "a@b.",
    "a@.c",
    "a\n@b.c",
]
NUMBER_STRINGS = [
    None,
    "",
    "0",
    "5",
    "4.5",
    " 4.5 ",
    "+.5",
    "5.",
    "5.1",
    "-1",
    "4e-1",
    "4d",
    "4.5\t",
    "NaN",
    "1e999",
]
COUNT_STRINGS = [
    None,
    "999",
    "1000",
    " +2000 ",
    "1,204",
    "2.4k",
    "7.0",
    "-3",
    str(2**63 - 1),
    str(2**63),
    "12\n",
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "2025-06-01",
        "2025-02-30 10:00:00",
        "2025-6-1 1:02:03",
        "2025-06-01 24:00:00",
    ),
    *(
        "2025-06-01 10:00:60",
        " 2025-06-01 10:00:00",
        "2025-06-01 10:00:00\n",
        "2025-06-01T10:00:00",
    ),
    *["2025-06-01 23:59:59", "2025-06-02 00:00:00", "2025-03-09 02:30:00"] * 6,
]
CODES = [None, None, 0, 6, 1, 1, 2, 2, 3, 3, 5, 5]
POSITIONS = [0.0, -0.0, 1.5, 20.0]
CITIES = [
    None,
    "Orvenna",
    "Taldrith",
    "Quessary",
    "orvenna",
    "Orvenna ",
    "Unknown",
    "😀",
    "～",
    "x" * 101,
]
MISTYPED_VALUES = [None, True, "7", "NaN", "", 1.5, 7, [], [1], {}, {"temp": 1}]
MIDNIGHT = datetime(2025, 6, 2, tzinfo=UTC)

ValueSource = Sequence | Callable[[], object]


def write_edge_case_tables(output_dir: Path, seed: int = 1, size: int = 400) -> None:
    """Write every source table to ``output_dir``, using ``size`` as the base row count."""
    rng = random.Random(seed)
    for name, (num_rows, column_sources) in _build_table_specs(rng, size).items():
        schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        values = [
            [
                source() if callable(source) else rng.choice(source)
                for _ in range(num_rows)
            ]
            for source in column_sources
        ]
        pq.write_table(
            pa.table(values, schema=schema),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )


def _build_table_specs(
    rng: random.Random, size: int
) -> dict[str, tuple[int, list[ValueSource]]]:
    def unique_ids(count: int) -> Callable[[], int]:
        return iter(rng.sample(range(-2, count + count // 4), count)).__next__

    small_size = size // 10
    ids = [None, *range(size // 8)]
    numbers = NUMBERS * 3 + HUGE_NUMBERS
    days = [None, *[date(2025, 1, 1) + timedelta(days=n) for n in range(60)]]
    timestamps = [
        MIDNIGHT + timedelta(seconds=s)
        for s in (-86400, -0.000001, 0, 0.999999, 61.5, 3600, 90000)
    ]
    names = [*STRINGS, *["Ana"] * 30]
    staff_emails = (f"{n}@staff.example" for n in range(size))
    coordinates = [None, "NA", "", *["0", "-0.0", " 1.50 ", "+2e1"] * 12, "1d"]
    departments = [
        *STRINGS,
        "hr",
        " Hr\t",
        "IT",
        "i.t.",
        "r&d",
        "2nd LINE",
        "buyer's",
        "ÉTUDES",
        " ",
    ]
    order_dates = [
        None,
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2000, 1, 1),
        datetime(2000, 2, 29),
    ]
    date_strings = [
        None,
        "NaN",
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "0000-01-01",
        "pending",
    ]
    return {
        "customer_file": (
            size,
            [[None, 1, 2], STRINGS, EMAILS, numbers, [None, "NA", "Pune "]],
        ),
        "employee_file": (
            size,
            [[None, 1, 2**62 + 1], STRINGS, EMAILS, date_strings, departments, numbers],
        ),
        "customer": (small_size, [unique_ids(small_size), names]),
        "part": (small_size, [unique_ids(small_size), names, numbers]),
        "orders": (
            size,
            [
                unique_ids(size),
                ids,
                [None, "F", "O", "P", "f"],
                numbers,
                order_dates,
                [None, "1-URGENT", "6-NONE"],
            ],
        ),
        "lineitem": (size * 3, [ids[1:] or [0], ids, numbers, numbers]),
        "store_sales": (
            size * 2,
            [
                unique_ids(size * 2),
                [None, *range(size)],
                ids,
                ids,
                CODES,
                numbers,
                numbers,
                TIMESTAMP_STRINGS,
            ],
        ),
        "staff": (
            small_size,
            [
                unique_ids(small_size),
                STRINGS[1:],
                STRINGS[1:],
                staff_emails.__next__,
                days[1:],
                CODES,
                CODES,
            ],
        ),
        "staff_changes": (
            size,
            [
                unique_ids(size),
                ["delete", "Update", *["create", "update"] * 8],
                ids,
                names,
                names,
                [
                    None,
                    "",
                    "x" * 101,
                    *[f"{n}@staff.example" for n in range(size // 4)],
                ],
                days,
                CODES,
                CODES,
            ],
        ),
        "hospital_requests": (
            size * 2,
            [
                unique_ids(size * 2),
                [
                    "read",
                    "other",
                    "delete_by_id",
                    *["delete_one", "set_status"] * 3,
                    *["insert"] * 6,
                ],
                lambda: _to_corrupted_json(rng, _hospital_payload(rng)),
            ],
        ),
        "ride_trips": (
            size,
            [
                STRINGS,
                [None, *timestamps],
                [None, *timestamps],
                STRINGS,
                STRINGS,
                STRINGS,
                [*NUMBERS, INFINITY],
                [
                    None,
                    "",
                    " ",
                    "Cash",
                    " cash ",
                    "Cash\t",
                    "Online",
                    "ONLINE",
                    "GIFT-CARD",
                    "a  b",
                ],
            ],
        ),
        "app_listings": (
            size * 2,
            [
                *(STRINGS, STRINGS, NUMBER_STRINGS, COUNT_STRINGS, STRINGS),
                [*COUNT_STRINGS, "10,000+", " 5+ ", "+", "1M+"],
                [None, "", "Free", " free", "Paid", "PAID ", "free trial"],
                [*NUMBER_STRINGS, "$4.99", "$ 2", "$$4.99", "€1", "$"],
                *[STRINGS] * 5,
            ],
        ),
        "city_file": (
            size,
            [
                unique_ids(size),
                [*[f"places_{n}.csv" for n in range(30)], "NA", " a,b "],
                STRINGS,
                [*STRINGS, *CITIES],
                STRINGS,
                coordinates,
                coordinates,
            ],
        ),
        "weather_responses": (
            size * 4,
            [
                *(
                    unique_ids(size * 4),
                    timestamps,
                    ["name", "id", "coord"],
                    CITIES,
                    ids,
                ),
                *(
                    [None, 9.0, *POSITIONS],
                    [None, NAN, *POSITIONS],
                    [None, 404, *[200] * 12],
                ),
                lambda: _to_corrupted_json(rng, _weather_payload(rng)),
            ],
        ),
        "retail_sales": (
            size * 2,
            [
                days,
                [None, "", "s", "s ", 'a,"b"\n'],
                [None, "NA", "k"],
                [None, -1, 0, 3, 8, 2**31 - 1],
                NUMBERS,
                CODES,
            ],
        ),
        "retail_inventory": (
            size * 2,
            [days, [None, "", "s", "S"], [None, "NA", "k"], [None, -4, 0, 5, 12, 40]],
        ),
    }


def _weather_payload(rng: random.Random) -> dict:
    condition = {
        "id": 1,
        "main": "Sky",
        "description": rng.choice([*STRINGS, "y" * 255, "y" * 256]),
        "icon": "i",
    }
    humidity = rng.choice([5, 2**31])
    temperatures = [12, -3.25, 290.16, 301.14, 999.99, 1000.0, -1000]
    return {
        "id": rng.choice([1, 2, 3, 2**40]),
        "name": rng.choice(CITIES),
        "dt": int(MIDNIGHT.timestamp())
        + rng.choice([-1, 0, 600, 7200, 86400, -200000, 2**60])
        + rng.randrange(9),
        "coord": {"lon": rng.choice(POSITIONS), "lat": 4},
        "sys": {"country": "XA"},
        "main": {
            "temp": rng.choice(temperatures),
            "feels_like": 280,
            "pressure": 1000,
            "humidity": humidity,
        },
        "wind": {"speed": 2.5, "deg": 90, "gust": 4},
        "clouds": {"all": 20},
        "visibility": 9000,
        "weather": [condition] * rng.choice([0, 1, 1, 1, 2]),
    }


def _hospital_payload(rng: random.Random) -> dict:
    def random_json_int(choices: Sequence[int]) -> object:
        number = rng.choice(choices)
        return rng.choice(
            [number, number, {"$numberInt": str(number)}, {"$numberLong": str(number)}]
        )

    statuses = ["Scheduled", "Completed", None]
    patient_ids = range(200)
    return {
        "_id": {"$oid": f"{rng.randrange(120):024x}"},
        "entity_type": rng.choice(
            ["appointment", "appointment", "Appointment", "patient_record"]
        ),
        "manual_id": random_json_int([1, 1, 1, 1, 2, 3, 2**62 + 1]),
        "patient_id": random_json_int(patient_ids),
        "status": rng.choice(statuses),
        "patient": {
            "patient_id": random_json_int(patient_ids),
            "name": rng.choice(STRINGS),
        },
        "appointment": {
            "date": "2025-06-01T10:00:00",
            "status": rng.choice(statuses),
            "reason": rng.choice(STRINGS),
        },
    }


def _to_corrupted_json(rng: random.Random, document: dict) -> str | None:
    """Serialize ``document`` with randomly dropped or mistyped fields. Some results are not valid JSON objects."""

    def corrupt_nested(value: object) -> object:
        if isinstance(value, dict):
            return {
                name: maybe_mistype(item)
                for name, item in value.items()
                if rng.random() > 0.03
            }
        return list(map(maybe_mistype, value)) if isinstance(value, list) else value

    def maybe_mistype(value: object) -> object:
        return (
            rng.choice(MISTYPED_VALUES)
            if rng.random() < 0.05
            else corrupt_nested(value)
        )

    text = json.dumps(
        corrupt_nested(document),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    corrupted_variants = [
        None,
        "",
        "null",
        "7",
        "{}",
        "<html>",
        f"[{text}]",
        text[: len(text) // 2],
        text[:-1],
    ]
    corrupted_variants += [
        text + " x",
        text + "}",
        text + text,
        f" \n{text}\n",
        text.replace('"', "'"),
    ]
    return rng.choice(corrupted_variants) if rng.random() < 0.15 else text
