"""Recursive multi-step forecasting for every series, using each day's forecast as input to the next."""

import functools
import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from ledgerwind.functions.columns import as_schema
from ledgerwind.functions.dates import calendar_features, future_dates
from ledgerwind.functions.numbers import non_negative_int
from ledgerwind.operators.ranking import last_n_per_key
from ledgerwind.plans.retail import demand
from ledgerwind.plans.retail.demand import LAGS, BoostingConfig
from ledgerwind.plans.retail.layers import SERIES_KEY, build_layers
from ledgerwind.sources.csv import write_csv
from ledgerwind.sources.tables import write_table
from ledgerwind.values import empty_dataframe
from ledgerwind.workspace import materialize, stored

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
HISTORY_ROWS = 60
FORECAST_SCHEMA = "forecast_date date, store_id string, sku string, forecast_qty bigint"
BACKTEST_SCHEMA = """
    store_id string, sku string, forecast_date date, origin_date date, forecast_qty bigint, naive_qty bigint,
    actual_qty bigint"""

# Adds a ``prediction`` column to a DataFrame of demand features.
Scorer = Callable[[DataFrame], DataFrame]


def recursive_forecast(
    gold: DataFrame,
    scorer: Scorer,
    horizon: int = HORIZON_DAYS,
    origin: date | None = None,
) -> DataFrame:
    """Forecast ``horizon`` days after ``origin`` (default: gold's latest date) for each series with a full lag history.

    Assumes no promotions. Each day's forecast becomes the most recent lag and is subtracted from on-hand stock.
    The state is one row per series, so all steps run in a single pass with no shuffle between them.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one day")
    if origin is None:
        state = _latest_state(gold)
    else:
        state = _latest_state(gold.filter(col("sale_date") <= origin)).withColumn(
            "last_date", lit(origin)
        )
    state = state.withColumn("promo_count", lit(0))
    for step, day in enumerate(future_dates("last_date", horizon), start=1):
        scored = scorer(state.withColumns(calendar_features(day)))
        forecast = scored.select(
            *state.columns, non_negative_int("prediction").alias("forecast_qty")
        )
        stock = greatest(col("on_hand") - col("forecast_qty"), lit(0.0))
        step_result = struct(
            lit(step).alias("step"),
            day.alias("forecast_date"),
            "forecast_qty",
            stock.alias("stock_after"),
        )
        next_lags = dict(zip(LAGS, map(col, ("forecast_qty", *LAGS))))
        state = forecast.withColumns(
            {**next_lags, "on_hand": stock, f"day_{step}": step_result}
        ).drop("forecast_qty")
    return state.select(
        *SERIES_KEY, inline(array(*[f"day_{step}" for step in range(1, horizon + 1)]))
    )


def stock_capped_average(features: DataFrame) -> DataFrame:
    """Predict the moving average, capped at on-hand stock. This scorer needs no training."""
    return features.withColumn("prediction", least(demand.moving_average(), "on_hand"))


def model_forecast(
    gold: DataFrame, model: PipelineModel | None, origin: date | None = None
) -> DataFrame:
    """Return the trained model's forecast per day and series, or an empty DataFrame if ``model`` is ``None``."""
    empty_df = empty_dataframe(gold.sparkSession, FORECAST_SCHEMA)
    if model is None:
        return empty_df
    return recursive_forecast(gold, model.transform, origin=origin).select(
        *empty_df.columns
    )


def forecast_from_model(
    spark: SparkSession, model: str, gold: str, origin: str | None = None
) -> DataFrame:
    """Forecast from the Parquet table at ``gold`` using the model saved at ``model``, without retraining.

    ``origin`` (YYYY-MM-DD) is the last date of history to use. It defaults to the latest date in the gold table.
    """
    return model_forecast(
        spark.read.parquet(gold),
        PipelineModel.load(model),
        origin and date.fromisoformat(origin),
    )


def backtest(
    gold: DataFrame, target: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Run a rolling-origin backtest: train once, then forecast each holdout week from the data available at its start.

    Each row has the forecast, the naive baseline (last quantity as of the origin) and the actual quantity. The model
    and a results CSV are written to the new directory ``target``. The result is empty if there is no training data.
    """
    features = demand.build_demand_features(gold)
    model = demand.train_demand_model(features, boosting)
    if model is None:
        return empty_dataframe(gold.sparkSession, BACKTEST_SCHEMA)
    model, cutoff = (
        demand.save_model(model, f"{target}/model"),
        features.first().cutoff_date,
    )
    recent = _select_forecast_inputs(gold, cutoff)

    def forecast_week(origin: date) -> DataFrame:
        history = recent.filter(col("sale_date") <= origin).groupBy(*SERIES_KEY)
        naive = history.agg(
            lit(origin).alias("origin_date"),
            max_by("qty", "sale_date").alias("naive_qty"),
        )
        return model_forecast(recent, model, origin).join(naive, list(SERIES_KEY))

    forecasts = [
        forecast_week(cutoff + timedelta(days))
        for days in range(0, demand.HOLDOUT_DAYS, HORIZON_DAYS)
    ]
    actuals = recent.select(
        *SERIES_KEY,
        col("sale_date").alias("forecast_date"),
        col("qty").alias("actual_qty"),
    )
    results = functools.reduce(DataFrame.union, forecasts).join(
        actuals, [*SERIES_KEY, "forecast_date"], "left"
    )
    results = materialize(results.select(*as_schema(BACKTEST_SCHEMA).names))
    write_csv(results, f"{target}/forecasts")
    return results


def publish_forecast(
    gold: DataFrame, root: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train the model, save it with its holdout metrics under ``<root>/models``, and export its forecast as CSV."""
    features = demand.build_demand_features(gold)
    model = demand.train_demand_model(features, boosting)
    if model is None:
        log.warning("There are no training rows, so there is no forecast")
    else:
        _save_model_with_metrics(
            model, features, f"{root}/models/demand-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
    forecast = materialize(model_forecast(gold, model))
    write_csv(forecast, f"{root}/gold/forecast_csv", "overwrite")
    return forecast


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the layers from ``<root>/raw``, then train, save and apply the demand model."""
    return publish_forecast(build_layers(spark, root), root)


def history_with_forecast(
    gold: DataFrame, forecast: DataFrame, rows: int = HISTORY_ROWS
) -> DataFrame:
    """Union the last ``rows`` actual quantities of each series with its forecast, for plotting."""
    actuals = last_n_per_key(
        gold.select(*SERIES_KEY, "sale_date", "qty"), SERIES_KEY, "sale_date", rows
    ).select(
        *SERIES_KEY,
        col("sale_date").alias("day"),
        lit("actual").alias("kind"),
        col("qty").alias("actual_qty"),
    )
    predictions = forecast.select(
        *SERIES_KEY,
        col("forecast_date").alias("day"),
        lit("forecast").alias("kind"),
        "forecast_qty",
    )
    return actuals.unionByName(predictions, allowMissingColumns=True)


def _save_model_with_metrics(
    model: PipelineModel, features: DataFrame, path: str
) -> None:
    model.save(path)
    metrics = write_table(
        demand.evaluate_model(features, model), f"{path}/holdout_errors"
    ).first()
    log.info(
        "Saved %s. On %d holdout rows MAPE is %s and RMSE is %s",
        path,
        metrics.test_rows,
        metrics.mape,
        metrics.rmse,
    )


def _select_forecast_inputs(gold: DataFrame, origin: date) -> DataFrame:
    """Select the rows needed to forecast from ``origin`` onward: each series' lag window and all later rows."""
    sales = gold.select(*SERIES_KEY, "sale_date", "qty", "on_hand")
    lag_rows = last_n_per_key(
        sales.filter(col("sale_date") <= origin), SERIES_KEY, "sale_date", len(LAGS)
    )
    return stored(lag_rows.drop("place").union(sales.filter(col("sale_date") > origin)))


def _latest_state(gold: DataFrame) -> DataFrame:
    """Return one row per series with its latest quantities as lags, its latest stock and the global latest date."""
    recent = last_n_per_key(
        gold.select(*SERIES_KEY, "sale_date", "qty", "on_hand"),
        SERIES_KEY,
        "sale_date",
        len(LAGS),
    )
    lags = [
        F.max(when(col("place") == n, col("qty"))).alias(lag)
        for n, lag in enumerate(LAGS, start=1)
    ]
    state = materialize(
        recent.groupBy(*SERIES_KEY).agg(
            *lags,
            max_by("on_hand", "sale_date").alias("on_hand"),
            F.max("sale_date").alias("last_date"),
        )
    )
    return state.withColumn(
        "last_date", state.select(F.max("last_date")).scalar()
    ).dropna()
