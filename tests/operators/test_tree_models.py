import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, sqrt, udf

from ledgerwind.operators.tree_models import fit_in_blocks


def test_split_points_are_sampled_in_single_scan_of_partitioned_input(spark):
    row_count = 25_000
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_calls(value):
        udf_calls.add(1)
        return value

    train_df = spark.range(0, row_count, 1, 3).withColumn(
        "x", greatest(F.hash("id") % 5000, lit(0))
    )
    train_df = train_df.withColumn("label", sqrt("x"))
    partitioned_df = train_df.repartition(2, "id").sortWithinPartitions(desc("id"))
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    regressor = GBTRegressor(maxIter=2, maxDepth=3, seed=42)
    model = fit_in_blocks(
        regressor,
        assembler,
        train_df,
        partitioned_df.withColumn("x", count_calls.asNondeterministic()("x")),
    )
    assert udf_calls.value == row_count

    models = model, regressor.fit(assembler.transform(partitioned_df))
    sample_df = assembler.transform(train_df.filter("id < 2000"))
    actual, expected = (
        [row.prediction for row in m.transform(sample_df).collect()] for m in models
    )
    assert actual == pytest.approx(expected, abs=1e-9)
