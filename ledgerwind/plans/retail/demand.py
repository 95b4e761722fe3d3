"""The demand model: a single gradient-boosted tree regressor that predicts the next daily quantity for every series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerwind.functions.dates import calendar_features
from ledgerwind.operators.series import (
    add_lag_features,
    lag_names,
    mape,
    rmse,
    time_split,
)
from ledgerwind.operators.summaries import combine_single_rows
from ledgerwind.operators.tree_models import fit_in_blocks
from ledgerwind.plans.retail.layers import DAY_KEY, SERIES_KEY
from ledgerwind.workspace import materialize

LAGS = tuple(lag_names(7))
FEATURES = (*LAGS, "weekday", "month", "on_hand", "promo_count")
HOLDOUT_DAYS = 28

# Boosting runs several short Spark jobs per tree over cached rows. Smaller tasks would be dominated by
# scheduling overhead, and larger ones would not fit in memory.
MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 1_000_000
DEFAULT_NUM_TASKS = 8
# Below this row count, Python task startup on each pass costs more than block-wise training saves.
MIN_ROWS_FOR_BLOCKS = 1_000_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters and feature columns for the demand model."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    features: Sequence[str] = FEATURES


def build_demand_features(gold: DataFrame) -> DataFrame:
    """Build ``FEATURES`` from gold, drop incomplete rows and add a ``split`` that holds out the last four weeks."""
    features = _with_lags(gold).withColumns(calendar_features("sale_date"))
    complete_rows = features.filter(col("on_hand").isNotNull()).select(
        *DAY_KEY, "qty", *FEATURES
    )
    return time_split(materialize(complete_rows), "sale_date", HOLDOUT_DAYS)


def train_demand_model(
    features: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> PipelineModel | None:
    """Fit the model on the training split only. Return ``None`` if that split is empty."""
    train_df = features.filter(col("split") == "train")
    row_count = train_df.count()
    if row_count == 0:
        return None
    assembler = VectorAssembler(inputCols=list(boosting.features), outputCol="features")
    regressor = GBTRegressor(
        labelCol="qty",
        lossType="squared",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        seed=boosting.seed,
    )
    num_partitions = max(
        min(DEFAULT_NUM_TASKS, row_count // MIN_ROWS_PER_TASK + 1),
        row_count // MAX_ROWS_PER_TASK + 1,
    )
    # Split points come from a seeded sample of each partition, so partitioning and row order must be deterministic.
    partitioned = train_df.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(
        *DAY_KEY
    )
    if row_count >= MIN_ROWS_FOR_BLOCKS:
        return PipelineModel(
            [
                assembler,
                fit_in_blocks(regressor, assembler, train_df, partitioned, row_count),
            ]
        )
    assembled = materialize(assembler.transform(partitioned).select("features", "qty"))
    return PipelineModel([assembler, regressor.fit(assembled)])


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model to a new ``path`` and return the reloaded copy, so results match later scoring runs."""
    model.save(path)
    return PipelineModel.load(path)


def score_holdout(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the holdout rows with a one-step-ahead ``prediction``, which is null if ``model`` is ``None``."""
    holdout = features.filter(col("split") == "test")
    if model is None:
        return holdout.withColumn("prediction", lit(None).cast("double"))
    return model.transform(holdout).drop("features")


def evaluate_model(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return one row with the split sizes and holdout error metrics for the model and a naive last-value baseline."""
    split_sizes = features.agg(
        F.max("cutoff_date").alias("cutoff_date"),
        count_if(col("split") == "train").alias("train_rows"),
        count_if(col("split") == "test").alias("test_rows"),
    )
    metrics = score_holdout(features, model).agg(
        rmse("qty", "lag_1").alias("naive_rmse"),
        rmse("qty", "prediction").alias("rmse"),
        mape("qty", "prediction").alias("mape"),
    )
    return combine_single_rows(split_sizes, metrics)


def moving_average() -> Column:
    """Return the row-wise mean of the lag features."""
    return sum(map(col, LAGS)) / len(LAGS)


def evaluate_baseline(daily_sales: DataFrame) -> DataFrame:
    """Return per-series holdout error metrics for the moving-average baseline used to benchmark the trained model."""
    predictions = materialize(
        _with_lags(daily_sales).select(
            *DAY_KEY, "qty", moving_average().alias("prediction")
        )
    )
    holdout = time_split(predictions, "sale_date", HOLDOUT_DAYS).filter(
        col("split") == "test"
    )
    return holdout.groupBy(*SERIES_KEY).agg(
        count("*").alias("test_rows"),
        mape("qty", "prediction").alias("mape"),
        rmse("qty", "prediction").alias("rmse"),
    )


def _with_lags(daily_sales: DataFrame) -> DataFrame:
    return add_lag_features(
        daily_sales, SERIES_KEY, "sale_date", "qty", len(LAGS)
    ).dropna(subset=LAGS)
