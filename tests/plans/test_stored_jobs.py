"""Tests for jobs that build on persisted state. Expected results are hand-computed and all data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from ledgerwind.plans.hospital import queries as hospital
from ledgerwind.plans.orders import queries as orders
from ledgerwind.plans.retail import demand, forecast
from ledgerwind.plans.sales import deliveries
from ledgerwind.plans.sales import queries as sales
from ledgerwind.plans.staff import replay, store
from ledgerwind.plans.weather import queries as weather
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.values import create_dataframe
from tests.plans.test_retail import make_sales_series
from tests.support import employee, response, collect_rows, make_source_df, write_source


@pytest.fixture
def folder(spark, tmp_path):
    """Return a function that writes the given source tables and returns their directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            write_source(spark, name, rows, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def make_location(line_id, city, degrees):
    return {
        "line_id": line_id,
        "source_file": "f",
        "accent_city": city,
        "latitude": degrees,
        "longitude": degrees,
    }


def make_coord_response(response_id, degrees, payload, hour, status=200):
    return {
        **response(response_id, "coord", "any", payload, status, hour),
        "latitude": degrees,
        "longitude": degrees,
    }


def test_second_order_batch_inserts_only_new_keys_and_appears_in_reports(
    spark, tmp_path, folder, monkeypatch
):
    early = datetime(1998, 12, 31)
    late = datetime(1999, 1, 1)
    order_rows = [
        (1, 1, "F", 10.005, early, "1-URGENT"),
        (2, 1, "F", 5.0, early, "5-LOW"),
        (3, 1, None, 1.0, late, "x"),
    ]
    line_items = [
        (1, 1, None, 9.0, 1, early),
        (1, 1, 2.9, 3.0, 1, early),
        (2, 1, 1.0, 0.5, 1, early),
    ]
    line_schema = f"{SCHEMAS['lineitem']}, l_linenumber int, l_shipdate timestamp_ntz"
    create_dataframe(spark, order_rows, SCHEMAS["orders"]).write.parquet(
        str(tmp_path / "orders.parquet")
    )
    create_dataframe(spark, line_items, line_schema).write.parquet(
        str(tmp_path / "lineitem.parquet")
    )
    product = {"p_partkey": 1, "p_name": "Pen", "p_retailprice": 2.0}
    source_dir = folder(customer=[{"c_custkey": 1, "c_name": "A"}], part=[product])
    target = str(tmp_path / "schema")
    monkeypatch.setattr(orders, "new_folder", lambda *_: target)

    assert collect_rows(orders.order_store_reports(spark, source_dir)) == [
        ("channel", "Online Store", 1, Decimal("10.01"), Decimal("10.01")),
        ("channel", "Partner Store", 1, 5, 5),
        ("month", "1998-12", 2, Decimal("15.01"), Decimal("7.505")),
        ("payment_method", "Credit Card", 2, Decimal("15.01"), Decimal("7.505")),
        ("price_deviation", "Pen", 2, Decimal("-0.5"), Decimal("-0.25")),
    ]
    # This reruns both batches against the same persisted schema.
    assert collect_rows(
        orders.order_schema_append(spark, source_dir).filter("table_name LIKE 'order%'")
    ) == [
        (1, "order_lines", "duplicate", 1, None),
        (1, "order_lines", "foreign_key", 1, None),
        (1, "order_lines", "loaded", 1, 6),
        (1, "orders", "foreign_key", 1, None),
        (1, "orders", "loaded", 1, Decimal("10.01")),
        (2, "order_lines", "duplicate", 2, None),
        (2, "order_lines", "loaded", 1, Decimal("0.5")),
        (2, "orders", "duplicate", 1, None),
        (2, "orders", "loaded", 1, 5),
        (2, "orders", "not_null", 1, None),
    ]


def test_median_imputation_and_weather_enrichment_run_per_delivery(
    spark, tmp_path, folder
):
    base_sale = {
        "customer_id": 1,
        "product_id": 1,
        "quantity": 2.9,
        "sold_at": "2025-06-01 12:00:00",
    }
    lines = [
        (2, 1, 1, 99.0),
        (3, 1, 5, None),
        (5, 1, 1, 4.0),
        (4, 2, 1, None),
        (6, 3, 9, 1.0),
    ]
    responses = [
        response(n, "name", "Taldrith", {"main": {"temp": n}}, hour=n)
        for n in (359, 360, 720)
    ]
    rows = [
        base_sale | dict(zip(("line_id", "sale_id", "store_code", "price"), line))
        for line in lines
    ]
    loaded_df = sales.sales_deliveries_load(
        spark, folder(store_sales=rows, weather_responses=responses)
    )
    assert collect_rows(
        loaded_df.select(
            "sale_id",
            "delivery",
            "store_id",
            "city",
            "quantity",
            "price",
            "temperature",
        )
    ) == [
        (1, 1, 5, "Taldrith", 2, 4.0, 359.0),
        (2, 2, 1, "Taldrith", 2, 50.0, 360.0),
        (3, 2, 9, "Quessary", 2, 1.0, None),
    ]
    (tmp_path / "short.csv").write_text(
        "sale_id,customer_id,product_id,store_id,quantity\n"
    )
    with pytest.raises(ValueError, match="lacks price, timestamp"):
        deliveries.read_delivery(spark, str(tmp_path / "short.csv"))


def test_staff_batch_replay_matches_sequential_processing_and_is_idempotent(
    spark, tmp_path
):
    rng = random.Random(3)
    expected = {n: employee(n) for n in (1, 4)}
    last_id = 4
    requests = []
    target = str(tmp_path / "target")
    store.import_employees(
        spark,
        write_source(spark, "staff", list(expected.values()), tmp_path / "staff"),
        target,
    )
    for change_id in range(60):
        change_type = rng.choice(["create", "create", "update", "delete"])
        role = rng.choice([None, 2, 3, 5, 9])
        employee_id, record = rng.choice([*expected, last_id, last_id + 1]), employee(
            rng.randrange(6)
        ) | {"role_code": role}
        requests.append(
            record
            | {
                "change_id": change_id,
                "change_type": change_type,
                "employee_id": employee_id,
            }
        )
        last_id += change_type == "create"
        if (
            change_type == "create"
            and role != 9
            and all(other["email"] != record["email"] for other in expected.values())
        ):
            expected[last_id] = record | {"employee_id": last_id}
        elif (
            change_type == "update"
            and employee_id in expected
            and role not in (None, 9)
        ):
            expected[employee_id]["role_code"] = role
        elif change_type == "delete":
            expected.pop(employee_id, None)

    for batch in (requests[:30], requests[:30], requests[30:], requests[:30]):
        replay.replay_batch(make_source_df(spark, "staff_changes", batch), target)
    assert collect_rows(store.read_employees(spark, target)) == collect_rows(
        make_source_df(spark, "staff", list(expected.values()))
    )
    assert replay.publish_staff_reports(spark, target).count() == len(expected)


def test_flattening_arbitrary_documents_preserves_every_leaf(spark, folder):
    payloads = [
        '{"_id": {"$oid": "ab"}, "patient": {"age": {"$numberLong": "-7"}, "tags": ["x", null, []]}}',
        '{"age": 1, "age": "12", "a.b": true, "w": 7.0, "big": 9223372036854775808,'
        ' "odd": {"$numberInt": "x"}, "n": 3}',
        "{}",
        '{"cut": 1}, "off": 2',
    ]
    requests = [
        {"request_id": n, "request_type": "insert", "payload": text}
        for n, text in enumerate(payloads)
    ]
    assert collect_rows(
        hospital.hospital_documents_append(spark, folder(hospital_requests=requests))
    ) == [
        (0, "_id", "object_id", "ab", None, None),
        (0, "patient.age", "integer", None, -7, None),
        (0, "patient.tags.0", "text", "x", None, None),
        (0, "patient.tags.1", "null", None, None, None),
        (0, "patient.tags.2", "empty", None, None, None),
        (1, "a.b", "boolean", "true", None, None),
        (1, "age", "text", "12", None, None),
        (1, "big", "number", None, None, 2.0**63),
        (1, "n", "integer", None, 3, None),
        (1, "odd.$numberInt", "text", "x", None, None),
        (1, "w", "number", None, None, 7.0),
    ]


def test_extended_json_double_is_not_parsed_as_integer(spark, folder):
    payload = json.dumps(
        {"manual_id": {"$numberDouble": "7"}, "patient_id": {"$numberInt": "7"}}
    )
    source_dir = folder(
        hospital_requests=[
            {"request_id": 1, "request_type": "insert", "payload": payload}
        ]
    )
    assert collect_rows(
        hospital.hospital_documents_flatten(spark, source_dir).select(
            "manual_id", "patient_id"
        )
    ) == [(None, 7)]


def test_observation_load_stats_and_restore_handle_extreme_timestamps(spark, folder):
    max_seconds = 9_223_372_036_854
    rain = {"id": 5, "description": "12"}
    conditions_by_dt = {
        -max_seconds: None,
        1_750_000_000_000: [rain, rain],
        max_seconds: [],
        max_seconds + 1: [],
    }
    payloads = [
        {"dt": dt, "main": {"temp": 283.15}, "wind": {"gust": 4}, "weather": conditions}
        for dt, conditions in conditions_by_dt.items()
    ]
    source_dir = folder(
        weather_responses=[
            response(n, "id", "any", payload) for n, payload in enumerate(payloads)
        ]
    )
    epoch_seconds = unix_seconds("obs_time")
    columns = [
        epoch_seconds,
        "weather_position",
        "weather_count",
        "weather_description",
        "temp_c",
        "wind_gust",
    ]
    assert collect_rows(
        weather.observation_collection_restore(spark, source_dir).select(*columns)
    ) == [
        (-max_seconds, 0, None, None, 10.0, 4.0),
        (1_750_000_000_000, 1, 2, "12", 10.0, 4.0),
        (1_750_000_000_000, 2, 2, "12", 10.0, 4.0),
        (max_seconds, 0, 0, None, 10.0, 4.0),
    ]
    assert len(collect_rows(weather.observation_daily_stats(spark, source_dir))) == 3
    assert collect_rows(
        weather.observation_export_scan(spark, source_dir).select(epoch_seconds)
    ) == [(dt,) for dt in list(conditions_by_dt)[:3]]


def test_dashboard_assigns_city_and_report_positions_across_runs(spark, folder):
    locations = [
        make_location(1, "b", "1"),
        make_location(2, "B", "1"),
        make_location(3, "silent", "2"),
    ]
    fog = {"main": {"temp": 3}, "weather": [{"description": "fog"}]}
    responses = [
        make_coord_response(9, 1.0, {}, 0),
        make_coord_response(2, 1.0, fog, 400),
        make_coord_response(1, 1.0, {}, 400),
        make_coord_response(3, 2.0, fog, 0, 502),
    ]
    dashboard_df = weather.weather_dashboard_refresh(
        spark, folder(city_file=locations, weather_responses=responses)
    )
    history = [(1, 9, False, "N/A"), (2, 1, False, "N/A"), (3, 2, True, "fog")]
    columns = [
        "city_name",
        "city_position",
        "position",
        "response_id",
        "is_latest",
        "condition",
    ]
    assert collect_rows(dashboard_df.select(*columns)) == [
        (*city, *row) for city in (("B", 1), ("b", 2)) for row in history
    ]


@pytest.mark.parametrize(
    "lookup_by, expected", [("coord", [2, None]), ("name", [3, None]), ("id", [4])]
)
def test_weather_fetch_falls_back_to_response_log_without_api_url(
    spark, folder, configure, lookup_by, expected
):
    configure({"spark.ledgerwind.weather.lookupBy": lookup_by})
    responses = [
        make_coord_response(1, 1.0, {}, 0),
        make_coord_response(2, 1.0, {}, 1),
        response(3, "name", "A", {}),
    ]
    responses.append(response(4, "id", "A", {}) | {"city_id": 7})
    source_dir = folder(
        city_file=[make_location(1, "A", "1"), make_location(2, "B", "2")],
        weather_responses=responses,
    )
    fetched_df = weather.live_weather_fetch(spark, source_dir).select(
        "city", "response_id", "http_status"
    )
    assert collect_rows(fetched_df) == [
        (city, response_id, 200 if response_id else 404)
        for city, response_id in zip("AB", expected)
    ]


def test_saved_model_forecasts_each_holdout_week_from_prior_data(spark, tmp_path):
    gold_df = make_sales_series(spark, [5] * 20 + list(range(100, 128)))
    cutoff = date(2025, 1, 20)
    backtest_df = forecast.backtest(
        gold_df, str(tmp_path / "test"), demand.BoostingConfig(trees=3)
    ).drop("store_id", "sku")
    assert collect_rows(backtest_df) == [
        (
            cutoff + timedelta(day + 1),
            cutoff + timedelta(day // 7 * 7),
            5,
            [5, 106, 113, 120][day // 7],
            100 + day,
        )
        for day in range(28)
    ]
    gold_df.write.parquet(str(tmp_path / "gold"))
    forecast_df = forecast.forecast_from_model(
        spark, str(tmp_path / "test/model"), str(tmp_path / "gold"), "2025-01-27"
    )
    assert collect_rows(forecast_df) == [
        (date(2025, 1, 28) + timedelta(day), "s", "k", 5) for day in range(7)
    ]


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    columns = {
        name: pmod(F.hash("id", lit(name)), 1000)
        for name in ("qty", "sku", "store_id", *demand.FEATURES)
    }
    features_df = spark.range(50_000).withColumns(
        {**columns, "sale_date": col("id"), "split": lit("train")}
    )
    predictions = []
    for cores in (1, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = demand.train_demand_model(features_df, demand.BoostingConfig(trees=2))
        predictions.append(
            [
                row.prediction
                for row in model.transform(features_df.filter("id < 200")).collect()
            ]
        )
    assert predictions[0] == pytest.approx(predictions[1])
