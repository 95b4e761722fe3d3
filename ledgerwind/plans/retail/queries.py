"""Retail jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans.retail import demand, forecast, layers
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import write_csv
from ledgerwind.workspace import run_concurrently, new_folder


def retail_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Build the silver sales table, which excludes returns and adds revenue."""
    return layers.build_silver_sales(
        read_table(spark, tables, "retail_sales"), new_folder(spark, "retail")
    )


def retail_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Build all layers from raw files and return daily sales and inventory per store and SKU."""
    root = new_folder(spark, "retail")
    run_concurrently(
        spark,
        lambda: write_csv(
            read_table(spark, tables, "retail_sales"), f"{root}/raw/sales"
        ),
        lambda: write_csv(
            read_table(spark, tables, "retail_inventory"), f"{root}/raw/inventory"
        ),
    )
    return layers.build_layers(spark, root)


def demand_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the demand model's feature table with a time-based train/holdout split."""
    return demand.build_demand_features(_build_gold(spark, tables)).drop("cutoff_date")


def demand_holdout_predictions(
    spark: SparkSession, tables: str, model_path: str | None = None
) -> DataFrame:
    """Return one-step-ahead holdout predictions after saving the model to ``model_path`` and reloading it."""
    features = demand.build_demand_features(_build_gold(spark, tables))
    model = demand.train_demand_model(features)
    if model is not None:
        model = demand.save_model(
            model, model_path or new_folder(spark, "demand-model")
        )
    predictions = demand.score_holdout(features, model).select(
        *layers.DAY_KEY, "qty", "prediction"
    )
    # Avoid filtering on the prediction column, which would evaluate the tree model twice per row.
    return predictions.limit(0) if model is None else predictions


def demand_model_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compare holdout error metrics for the demand model and a naive forecast."""
    features = demand.build_demand_features(_build_gold(spark, tables))
    return demand.evaluate_model(features, demand.train_demand_model(features))


def demand_baseline_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute holdout error metrics per series for a seven-row moving average baseline."""
    return demand.evaluate_baseline(layers.daily_sales(_build_silver(spark, tables)))


def demand_recursive_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Return a seven-day moving average forecast per series, capped by remaining inventory."""
    return forecast.recursive_forecast(
        _build_gold(spark, tables), forecast.stock_capped_average
    )


def retail_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the trained model's seven-day forecast for every store and SKU."""
    return forecast.publish_forecast(
        _build_gold(spark, tables), new_folder(spark, "retail")
    )


def demand_forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest four weekly forecasts from one saved model against the naive forecast and actual sales."""
    return forecast.backtest(_build_gold(spark, tables), new_folder(spark, "backtest"))


def demand_history_with_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last 60 daily quantities per series, followed by the trained model's forecast."""
    gold = _build_gold(spark, tables)
    model = demand.train_demand_model(demand.build_demand_features(gold))
    return forecast.history_with_forecast(gold, forecast.model_forecast(gold, model))


def _build_silver(spark: SparkSession, tables: str) -> DataFrame:
    return layers.silver_sales(read_table(spark, tables, "retail_sales"))


def _build_gold(spark: SparkSession, tables: str) -> DataFrame:
    return layers.gold_sales(
        _build_silver(spark, tables), read_table(spark, tables, "retail_inventory")
    )
