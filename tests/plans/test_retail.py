import logging
import math
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from ledgerwind.plans.retail import demand, forecast, layers, queries
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import read_csv_typed, write_csv
from ledgerwind.values import create_dataframe
from tests.support import collect_rows, write_source

GOLD_SCHEMA = "sale_date date, store_id string, sku string, qty bigint, promo_count bigint, on_hand double"


def make_sales_series(spark, quantities, stock=100.0):
    start_date = date(2025, 1, 1)
    rows = [
        (start_date + timedelta(days=n), "s", "k", qty, 0, stock)
        for n, qty in enumerate(quantities)
    ]
    return create_dataframe(spark, rows, GOLD_SCHEMA)


@pytest.fixture(scope="module")
def root(spark, sample_tables, tmp_path_factory):
    """Run the job end to end with the full-size model and return its root directory."""
    root_dir = str(tmp_path_factory.mktemp("retail"))
    for name in ("sales", "inventory"):
        write_csv(
            read_table(spark, sample_tables, f"retail_{name}"), f"{root_dir}/raw/{name}"
        )
    forecast.forecast_demand(spark, root_dir)
    return root_dir


@pytest.fixture(scope="module")
def gold(spark, root):
    return spark.read.parquet(f"{root}/gold/daily_sales")


@pytest.fixture(scope="module")
def model(root):
    [model_path] = Path(root, "models").iterdir()
    return PipelineModel.load(str(model_path))


@pytest.fixture(scope="module")
def published(spark, root):
    return read_csv_typed(spark, f"{root}/gold/forecast_csv", forecast.FORECAST_SCHEMA)


@pytest.fixture(scope="module")
def histories(gold):
    rows_by_series = defaultdict(list)
    for row in gold.orderBy("sale_date").collect():
        rows_by_series[row.store_id, row.sku].append(row)
    return rows_by_series


def test_saved_model_outperforms_naive_baseline(gold, model):
    features_df = demand.build_demand_features(gold)
    metrics = demand.evaluate_model(features_df, model).first()
    predictions = demand.score_holdout(features_df, model).collect()
    assert model.stages[-1].getNumTrees == 200
    assert 0 < metrics.rmse <= 0.9 * metrics.naive_rmse
    assert (
        metrics.test_rows == len(predictions)
        and min(row.sale_date for row in predictions) > metrics.cutoff_date
    )
    assert metrics.rmse == pytest.approx(
        math.sqrt(
            sum((r.qty - r.prediction) ** 2 for r in predictions) / len(predictions)
        )
    )


def test_forecast_matches_sequential_per_series_predictions(
    histories, model, published
):
    last_date = max(rows[-1].sale_date for rows in histories.values())
    expected = []
    for key, rows in histories.items():
        lags = [row.qty for row in reversed(rows[-7:])]
        stock = rows[-1].on_hand
        for day in [
            last_date + timedelta(days=step) for step in range(1, 8) if len(rows) >= 7
        ]:
            features = Vectors.dense([*lags, day.weekday(), day.month, stock, 0])
            quantity = max(0, round(model.stages[-1].predict(features)))
            lags = [quantity, *lags[:6]]
            stock = max(0, stock - quantity)
            expected.append((day, *key, quantity))
    assert collect_rows(published) == sorted(expected)


def test_most_forecast_totals_are_within_factor_of_two_of_last_week(
    histories, published
):
    totals = collect_rows(published.groupBy(*layers.SERIES_KEY).sum("forecast_qty"))
    last_week_qty = {
        key: sum(row.qty for row in rows[-7:]) for key, rows in histories.items()
    }
    within_bounds = [
        last_week_qty[store, sku] / 2 <= total <= last_week_qty[store, sku] * 2
        for store, sku, total in totals
    ]
    assert sum(within_bounds) >= 0.8 * len(within_bounds)


def test_history_with_forecast_combines_last_sixty_actuals_and_forecast(
    gold, histories, published
):
    history_rows = [
        (*key, r.sale_date, "actual", r.qty, None)
        for key, rows in histories.items()
        for r in rows[-60:]
    ]
    forecast_rows = [
        (store, sku, day, "forecast", None, qty)
        for day, store, sku, qty in collect_rows(published)
    ]
    assert collect_rows(forecast.history_with_forecast(gold, published)) == sorted(
        history_rows + forecast_rows
    )


def test_model_queries_learn_weekly_pattern_despite_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    def get_expected_qty(day, base_qty):
        return base_qty * (3 if day.weekday() >= 5 else 1)

    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(90)]
    base_qty_by_sku = {"small": 10, "large": 40}
    sales = [
        {
            "sale_date": day,
            "store_id": "s",
            "sku": sku,
            "qty": get_expected_qty(day, base_qty),
        }
        for day in days
        for sku, base_qty in base_qty_by_sku.items()
    ]
    edge_cases = [
        {**sales[0], "qty": -5},
        {**sales[0], "qty": None},
        {**sales[0], "sku": None},
        {**sales[0], "sku": "brief"},
    ]
    inventory = [
        {"snapshot_date": days[0], "store_id": "s", "sku": "small", "on_hand": 900}
    ]
    write_source(
        spark, "retail_sales", sales + edge_cases, tmp_path / "retail_sales.parquet"
    )
    write_source(
        spark, "retail_inventory", inventory, tmp_path / "retail_inventory.parquet"
    )
    tables_dir = str(tmp_path)
    model_path = str(tmp_path / "model")

    predictions = queries.demand_holdout_predictions(
        spark, tables_dir, model_path
    ).collect()
    assert len(predictions) == 2 * 28 and all(
        abs(row.prediction - row.qty) < 0.5 for row in predictions
    )

    # Reuse the saved model so the remaining queries do not retrain an identical one.
    monkeypatch.setattr(
        demand, "train_demand_model", lambda *_: PipelineModel.load(model_path)
    )
    assert queries.demand_model_errors(spark, tables_dir).first().rmse < 0.5
    forecast_days = [days[-1] + timedelta(days=step) for step in range(1, 8)]
    expected = sorted(
        (day, "s", sku, get_expected_qty(day, base_qty))
        for day in forecast_days
        for sku, base_qty in base_qty_by_sku.items()
    )
    assert collect_rows(queries.retail_forecast(spark, tables_dir)) == expected
    counts_df = (
        queries.demand_history_with_forecast(spark, tables_dir).groupBy("kind").count()
    )
    assert collect_rows(counts_df) == [("actual", 2 * 60 + 1), ("forecast", 2 * 7)]


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "ledgerwind")
    level_shift_df = make_sales_series(spark, [5] * 20 + [1000] * 28)
    forecast_df = forecast.publish_forecast(
        level_shift_df, str(tmp_path), demand.BoostingConfig(trees=3)
    )
    assert [row.forecast_qty for row in forecast_df.collect()] == [5] * 7
    assert "On 28 holdout rows" in caplog.text and "RMSE is 995.0" in caplog.text


def test_empty_training_set_produces_no_model(spark, tmp_path):
    short_series_df = make_sales_series(spark, range(10))
    features_df = demand.build_demand_features(short_series_df)
    assert collect_rows(
        demand.evaluate_model(features_df, demand.train_demand_model(features_df))
    ) == [(date(2024, 12, 13), 0, 3, 1.0, None, None)]
    assert forecast.publish_forecast(short_series_df, str(tmp_path)).isEmpty()


def test_model_queries_on_empty_tables(spark, empty_tables):
    assert collect_rows(queries.demand_model_errors(spark, empty_tables)) == [
        (None, 0, 0, None, None, None)
    ]
    for query in (
        queries.retail_forecast,
        queries.demand_holdout_predictions,
        queries.demand_history_with_forecast,
    ):
        assert query(spark, empty_tables).isEmpty()


def test_baseline_is_capped_by_stock_and_skips_short_series(spark):
    forecast_df = forecast.recursive_forecast(
        make_sales_series(spark, [4] * 7, stock=10.5),
        forecast.stock_capped_average,
        horizon=4,
    )
    steps_df = forecast_df.select("step", "forecast_qty", "stock_after")
    assert collect_rows(steps_df) == [
        (1, 4, 6.5),
        (2, 4, 2.5),
        (3, 2, 0.5),
        (4, 0, 0.5),
    ]
    assert forecast.recursive_forecast(
        make_sales_series(spark, [4] * 6), forecast.stock_capped_average
    ).isEmpty()


def test_rerun_overwrites_every_layer(spark, tmp_path):
    csv_by_table = {
        "sales": "date,store,sku,qty,price,promo\n2025-01-01,s,k,2,1.5,1\n2025-01-01,s,k,-1,1.5,0\n",
        "inventory": "date,store,sku,on_hand\n2025-01-01,s,k,4\n2025-01-01,s,k,9\n",
        "promotions": "id,sku,start,end,discount\nP1,k,2025-01-01,2025-01-09,10\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / "raw" / name).mkdir(parents=True)
        (tmp_path / "raw" / name / "delivery.csv").write_text(text)
    for _ in range(2):
        gold_df = layers.build_layers(spark, str(tmp_path))

    assert collect_rows(gold_df) == [(date(2025, 1, 1), "s", "k", 2, 3.0, 1, 9.0)]
    assert collect_rows(
        read_csv_typed(spark, f"{tmp_path}/gold/daily_sales_csv", gold_df.schema)
    ) == collect_rows(gold_df)
    expected_counts = {
        "bronze/sales": 2,
        "bronze/inventory": 2,
        "silver/sales": 1,
        "silver/inventory": 2,
        "silver/promotions": 1,
    }
    assert {
        table: spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in expected_counts
    } == expected_counts


def test_backtest_forecasts_from_recent_rows_and_keeps_inactive_series(
    spark, tmp_path, monkeypatch
):
    inactive_df = make_sales_series(spark, [5] * 9).replace("k", "ended", "sku")
    input_counts = []
    original_model_forecast = forecast.model_forecast

    def spy_model_forecast(gold_df, *args):
        input_counts.append(gold_df.count())
        return original_model_forecast(gold_df, *args)

    monkeypatch.setattr(forecast, "model_forecast", spy_model_forecast)
    backtest_df = forecast.backtest(
        make_sales_series(spark, [5] * 300).union(inactive_df),
        str(tmp_path),
        demand.BoostingConfig(trees=1),
    )
    assert collect_rows(
        backtest_df.groupBy("sku", "forecast_qty", "naive_qty", "actual_qty").count()
    ) == [
        ("ended", 5, 5, None, 28),
        ("k", 5, 5, 5, 28),
    ]
    assert input_counts == [7 + 7 + 28] * 4
