"""Build MLlib models from the trees fitted by :mod:`ledgerwind.operators.boosting`."""

import json
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from ledgerwind.operators.boosting import RegressionTree, fit_boosted_trees
from ledgerwind.sources import files
from ledgerwind.workspace import new_folder

# MLlib fits every tree but the first to the negative gradient of the squared error, which is twice the residual.
_GRADIENT_SCALE = 2.0
_METADATA_FIELDS = """
    numClasses maxBins featureArity unorderedFeatures numBins impurity quantileStrategy maxDepth minInstancesPerNode
    minWeightFractionPerNode minInfoGain numTrees numFeaturesPerNode"""
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def fit_in_blocks(
    regressor: GBTRegressor,
    assembler: VectorAssembler,
    train_df: DataFrame,
    ordered_df: DataFrame | None = None,
    row_count: int | None = None,
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared error loss on all rows and features.

    The number of trees, depth, step size, bins and seed come from ``regressor``. ``train_df`` is scanned several
    times. Split points come from a seeded per-partition sample; ``ordered_df`` can supply the same rows in a
    deterministic layout for that sample, and is scanned once. Pass ``row_count`` if it is already known. The model
    predicts, saves and loads like any other MLlib model, but does not record node impurity (variance).
    """
    row_count = train_df.count() if row_count is None else row_count
    sample_df = assembler.transform(train_df.limit(regressor.getMaxBins()))
    split_points = _find_split_points(
        regressor,
        assembler.transform(train_df if ordered_df is None else ordered_df),
        sample_df,
        row_count,
    )
    remaining_iterations = regressor.getMaxIter() - 1
    weights = [1.0] + [regressor.getStepSize()] * remaining_iterations
    learning_rates = [1.0] + [
        regressor.getStepSize() * _GRADIENT_SCALE
    ] * remaining_iterations
    features_and_label = train_df.select(
        *assembler.getInputCols(), regressor.getLabelCol()
    )
    trees = fit_boosted_trees(
        features_and_label,
        row_count,
        split_points,
        learning_rates,
        regressor.getMaxDepth(),
    )
    return _to_mllib_model(
        train_df.sparkSession, regressor, trees, weights, split_points
    )


def _find_split_points(
    regressor: GBTRegressor,
    assembled_df: DataFrame,
    sample_df: DataFrame,
    row_count: int,
) -> list[list[float]]:
    """Return the candidate split thresholds that the regressor would use on all ``row_count`` rows.

    PySpark has no API for this, so it calls into the JVM. MLlib would assemble every row just to count them, so
    the count is passed in and the remaining metadata is inferred from ``sample_df``.
    """
    jvm = assembled_df.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    def extract_instances(df: DataFrame):
        return get_scala_object("ml.util.DatasetUtils").extractInstances(
            regressor._java_obj, df._jdf, jvm.scala.Option.empty()
        )

    regressor._transfer_params_to_java()
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(regressor.getMaxBins())
    sample_metadata = get_scala_object(
        "ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(extract_instances(sample_df), strategy)
    metadata = getattr(jvm, "org.apache.spark.ml.tree.impl.DecisionTreeMetadata")(
        sample_metadata.numFeatures(),
        row_count,
        float(row_count),
        *[getattr(sample_metadata, name)() for name in _METADATA_FIELDS.split()],
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        extract_instances(assembled_df), metadata, regressor.getSeed()
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def _to_mllib_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: Sequence[RegressionTree],
    weights: Sequence[float],
    split_points: Sequence[Sequence[float]],
) -> GBTRegressionModel:
    """Write the trees as a saved MLlib model and load it."""

    def build_metadata(class_name: str, uid: str, params: dict[str, object]) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        dimensions = {"numFeatures": len(split_points), "numTrees": len(trees)}
        return json.dumps(
            {
                **header,
                "uid": uid,
                "paramMap": params,
                "defaultParamMap": {},
                **dimensions,
            }
        )

    node_rows, tree_rows = [], []
    for tree_id, (tree, weight) in enumerate(zip(trees, weights)):
        node_rows += [
            (tree_id, node)
            for node in _iter_node_rows(tree, tree.rate / weight, split_points)
        ]
        tree_rows.append(
            (
                tree_id,
                build_metadata(
                    "DecisionTreeRegressionModel", f"{regressor.uid}_{tree_id}", {}
                ),
                weight,
            )
        )
    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    path = new_folder(spark, "trees")
    metadata = build_metadata("GBTRegressionModel", regressor.uid, params)
    files.make_file(spark, f"{path}/metadata/part-00000", metadata.encode())
    spark.createDataFrame(node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
    spark.createDataFrame(
        tree_rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    return GBTRegressionModel.load(path)


def _iter_node_rows(
    tree: RegressionTree, scale: float, split_points: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    # MLlib numbers saved nodes in pre-order, which is equivalent to sorting by their path from the root.
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.means, key=bin))
    }
    for node, node_id in node_ids.items():
        count = tree.sizes[node]
        prediction = scale * tree.means[node]
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            (feature, last_bin), left, right = tree.splits[node], 2 * node, 2 * node + 1
            gain = (
                tree.sizes[left]
                * tree.sizes[right]
                * (scale * (tree.means[left] - tree.means[right]) / count) ** 2
            )
            split_fields = (
                gain,
                node_ids[left],
                node_ids[right],
                (feature, [split_points[feature][last_bin]], -1),
            )
        yield node_id, prediction, 0.0, [
            float(count),
            count * prediction,
            count * prediction**2,
        ], count, *split_fields
