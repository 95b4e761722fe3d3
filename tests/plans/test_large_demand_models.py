"""Test the demand queries with the block-based training used for large datasets."""

from datetime import date, timedelta

import pytest
from pyspark.ml.regression import GBTRegressor

from ledgerwind.plans.retail import demand, queries
from tests.support import collect_rows, write_source

DAYS = [date(2025, 1, 1) + timedelta(days=n) for n in range(70)]
FORECAST_DAYS = [DAYS[-1] + timedelta(days=step) for step in range(1, 8)]


def units_sold(day):
    return 30 if day.weekday() >= 5 else 10


@pytest.fixture
def weekly_tables(spark, tmp_path, monkeypatch):
    """Force block-based training and write sales with a weekly pattern that the first tree fits exactly."""
    original_train = demand.train_demand_model
    monkeypatch.setattr(demand, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(
        demand,
        "train_demand_model",
        lambda features_df, *_: original_train(
            features_df, demand.BoostingConfig(trees=2)
        ),
    )
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were boosted one by one")
    )
    sales = [
        {"sale_date": day, "store_id": "s", "sku": "k", "qty": units_sold(day)}
        for day in DAYS
    ]
    inventory = [
        {"snapshot_date": DAYS[0], "store_id": "s", "sku": "k", "on_hand": 900}
    ]
    write_source(spark, "retail_sales", sales, tmp_path / "retail_sales.parquet")
    write_source(
        spark, "retail_inventory", inventory, tmp_path / "retail_inventory.parquet"
    )
    return str(tmp_path)


def test_history_with_forecast_follows_weekly_pattern(spark, weekly_tables):
    history_rows = [
        ("s", "k", day, "actual", units_sold(day), None) for day in DAYS[-60:]
    ]
    forecast_rows = [
        ("s", "k", day, "forecast", None, units_sold(day)) for day in FORECAST_DAYS
    ]
    assert (
        collect_rows(queries.demand_history_with_forecast(spark, weekly_tables))
        == history_rows + forecast_rows
    )


def test_published_forecast_follows_weekly_pattern(spark, weekly_tables):
    assert collect_rows(queries.retail_forecast(spark, weekly_tables)) == [
        (day, "s", "k", units_sold(day)) for day in FORECAST_DAYS
    ]


def test_holdout_errors_are_zero(spark, weekly_tables):
    assert collect_rows(
        queries.demand_model_errors(spark, weekly_tables).drop("naive_rmse")
    ) == [(DAYS[-29], 35, 28, 0, 0)]


def test_saved_model_predicts_every_holdout_row(spark, weekly_tables):
    expected = [(day, "s", "k", units_sold(day), units_sold(day)) for day in DAYS[-28:]]
    assert (
        collect_rows(queries.demand_holdout_predictions(spark, weekly_tables))
        == expected
    )


def test_holdout_filter_does_not_reevaluate_scoring_udf(spark, weekly_tables, capsys):
    queries.demand_holdout_predictions(spark, weekly_tables).explain()
    scoring_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "UDF(features" in line
    ]
    assert len(scoring_nodes) == 1
