import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from ledgerwind.operators import boosting
from ledgerwind.operators.tree_models import fit_in_blocks
from ledgerwind.plans.retail import demand
from ledgerwind.workspace import materialize


def hash_bucket(salt, num_buckets):
    return pmod(F.hash("id", lit(salt)), num_buckets)


def test_fit_in_blocks_matches_mllib(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 5)
    columns = {
        "wide": hash_bucket("wide", 900) - 50,
        "few": hash_bucket("few", 4),
        "fixed": lit(3),
        "fine": hash_bucket("f", 70) / 7,
    }
    label = col("wide") * col("few") / 9 + F.pow("fine", 2) + hash_bucket("noise", 30)
    train_df = materialize(
        spark.range(0, 30_000, 1, 3).withColumns(columns).withColumn("qty", label)
    )
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    regressor = GBTRegressor(labelCol="qty", maxIter=11, maxDepth=3, seed=42)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_in_blocks(regressor, assembler, train_df).save(str(tmp_path / "model"))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    assembled = assembler.transform(train_df)
    models = GBTRegressionModel.load(str(tmp_path / "model")), regressor.fit(assembled)
    actual, expected = (
        [row.prediction for row in m.transform(assembled.filter("id < 2000")).collect()]
        for m in models
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    assert models[0].treeWeights == models[1].treeWeights
    assert models[0].featureImportances.toArray() == pytest.approx(
        models[1].featureImportances.toArray()
    )


@pytest.mark.parametrize("label", ["5", "IF(id = 0, 100, IF(id < 4, 2, id % 2))"])
def test_zero_gain_nodes_are_not_split(spark, label):
    train_df = spark.range(6).withColumn("label", expr(label))
    assembler = VectorAssembler(inputCols=["id"], outputCol="features")
    model = fit_in_blocks(GBTRegressor(maxIter=2, maxDepth=3), assembler, train_df)
    assert all(
        row.prediction == row.label
        for row in model.transform(assembler.transform(train_df)).collect()
    )


def test_large_demand_model_fits_in_blocks_on_all_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were boosted one by one")
    )
    train_size = 1_000_000
    features = spark.range(train_size + 10).selectExpr(
        "id AS sale_date",
        "0 AS store_id",
        "0 AS sku",
        "id % 7 AS weekday",
        f"IF(id < {train_size}, id % 7, 1000) AS qty",
        f"IF(id < {train_size}, 'train', 'test') AS split",
    )
    model = demand.train_demand_model(
        features, demand.BoostingConfig(trees=1, features=["weekday"])
    )
    assert all(
        row.prediction == row.weekday
        for row in demand.score_holdout(features, model).collect()
    )


def test_builds_full_histogram_once_per_ten_trees_and_matches_mllib(spark, monkeypatch):
    columns = {
        name: hash_bucket(name, num_buckets)
        for name, num_buckets in zip("abcde", (500, 90, 40, 7, 60))
    }
    label = expr("a * d / 9 + pow(b - e, 2) / 7 + c") + hash_bucket("noise", 30)
    train_df = materialize(
        spark.range(0, 20_000, 1, 2).withColumns(columns).withColumn("label", label)
    )
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    regressor = GBTRegressor(maxIter=12, maxDepth=3, seed=42)
    row_counts = []
    original_measure = boosting._measure

    def spy_measure(*args):
        histograms = original_measure(*args)
        row_counts.append(histograms[:, 0, 0].sum())
        return histograms

    monkeypatch.setattr(boosting, "_measure", spy_measure)
    assembled = assembler.transform(train_df)
    models = fit_in_blocks(regressor, assembler, train_df), regressor.fit(assembled)
    assert [count for count in row_counts if count > 10_000] == [20_000] * 2
    actual, expected = (
        [row.prediction for row in m.transform(assembled.filter("id < 2000")).collect()]
        for m in models
    )
    assert actual == pytest.approx(expected, abs=1e-9)
