"""Gradient-boosted regression trees for large training sets.

Each level of each tree takes a full pass over the data, and MLlib spends most of it on per-row object overhead. This
module caches rows as bit-packed blocks of binned features, and each pass sums per-task histograms of the residuals.
Only the smaller child of a split is aggregated: its sibling and the next tree's root come from histogram subtraction.
Split points, gains and tree weights match MLlib's, so the model is identical except for rounding and exact ties.
"""

import functools
import gc
import itertools
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from ledgerwind.workspace import ship_library

MAX_ROWS_PER_TASK = 8_000_000
_BATCHES_PER_BLOCK = 8
_BITS_PER_CELL = 15
# Between refreshes of the cached residuals, each pass subtracts the newer trees' predictions on the fly.
_TREES_PER_REFRESH, _TREES_PER_CHECKPOINT = 10, 50
_MAX_COLLECTED_HISTOGRAMS = 256
_WORKING_BYTES = 16 << 20


class FeatureBitField(NamedTuple):
    """Location of a feature's bin index: ``bits`` bits at offset ``shift`` in the packed cell of its ``group``."""

    group: int
    shift: int
    bits: int


class Block(NamedTuple):
    """A block of rows: bit-packed ``cells``, indexed by feature group and row, and the current residuals."""

    fields: Sequence[FeatureBitField]
    cells: np.ndarray
    residuals: np.ndarray | None

    def exceeds(self, feature: int, threshold_bin: int) -> np.ndarray:
        """Return a mask of the rows whose bin for ``feature`` is greater than ``threshold_bin``."""
        group, shift, bits = self.fields[feature]
        return self.cells[group] & ((2**bits - 1) << shift) > threshold_bin << shift

    def take(self, rows: np.ndarray) -> "Block":
        """Return a block of the rows at the given indices."""
        residuals = None if self.residuals is None else self.residuals.take(rows)
        return Block(self.fields, self.cells.take(rows, axis=1), residuals)


class RegressionTree(NamedTuple):
    """A heap-indexed binary tree: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``splits`` maps each internal node to its feature and the highest bin that goes left; ``means`` maps each node
    to its mean residual. The tree adds ``rate`` times a leaf's mean to the prediction.
    """

    rate: float
    splits: dict[int, tuple[int, int]]
    means: dict[int, float]
    sizes: dict[int, int]


def fit_boosted_trees(
    train_df: DataFrame,
    size: int,
    split_points: Sequence[Sequence[float]],
    learning_rates: Sequence[float],
    max_depth: int,
) -> list[RegressionTree]:
    """Fit one tree per learning rate using squared error loss.

    ``train_df`` has ``size`` rows, with the feature columns followed by the label. Each feature may have up to 255
    ascending ``split_points``.
    """
    blocks = _cache_binned_blocks(train_df, size, split_points)
    previous_blocks = None
    trees = []
    # Count-only passes read this copy without residuals, which halves the data sent to the Python workers.
    feature_blocks = blocks.map(lambda block: block._replace(residuals=None)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    for rate_batch in itertools.batched(learning_rates, _TREES_PER_REFRESH):
        if trees:
            previous_blocks = blocks
            blocks = blocks.map(
                functools.partial(_update_residuals, trees=trees[-_TREES_PER_REFRESH:])
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if (
                len(trees) % _TREES_PER_CHECKPOINT == 0
                and blocks.context.getCheckpointDir()
            ):
                blocks.checkpoint()
        # Recompute the root histogram after each refresh so rounding errors from subtraction do not accumulate.
        [root_histogram], newer = _measure(blocks), []
        if previous_blocks is not None:
            previous_blocks.unpersist()
        for learning_rate in rate_batch:
            tree, histograms = _grow_tree(
                blocks, tuple(newer), root_histogram, learning_rate, max_depth
            )
            newer.append(tree)
            if len(newer) < len(rate_batch):
                root_histogram = _next_root_histogram(
                    tree,
                    histograms
                    | _compute_child_histograms(
                        feature_blocks, (), tree, max_depth, histograms
                    ),
                )
        trees += newer
    blocks.unpersist()
    feature_blocks.unpersist()
    return trees


def _allocate_bit_fields(
    split_points: Sequence[Sequence[float]],
) -> Iterator[FeatureBitField]:
    group = shift = 0
    for points in split_points:
        bits = max(1, len(points).bit_length())
        if shift + bits > _BITS_PER_CELL:
            group, shift = group + 1, 0
        yield FeatureBitField(group, shift, bits)
        shift += bits


def _cache_binned_blocks(
    train_df: DataFrame, size: int, split_points: Sequence[Sequence[float]]
) -> RDD:
    """Bin and cache the rows, partitioned evenly over full task waves since every pass waits for its slowest task."""
    fields = tuple(_allocate_bit_fields(split_points))
    num_groups = fields[-1].group + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batches in itertools.batched(batches, _BATCHES_PER_BLOCK):
            *features, labels = (
                column.to_numpy()
                for column in pa.Table.from_batches(block_batches).columns
            )
            cells = np.zeros((num_groups, len(labels)), np.uint16)
            for field, points, values in zip(fields, split_points, features):
                cells[field.group] |= (
                    np.searchsorted(points, values).astype(np.uint16) << field.shift
                )
            yield pa.record_batch(
                {"cells": [cells.tobytes()], "labels": [labels.tobytes()]}
            )

    def unpack(row: Row) -> Block:
        return Block(
            fields,
            np.frombuffer(row.cells, np.uint16).reshape(num_groups, -1),
            np.frombuffer(row.labels),
        )

    ship_library(train_df.sparkSession)
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    numeric_df = train_df.select(
        *[col(name).cast("double") for name in train_df.columns]
    )
    packed_df = numeric_df.mapInArrow(pack, "cells binary, labels binary")
    repartitioned_df = packed_df.repartition(
        cores * math.ceil(size / (cores * MAX_ROWS_PER_TASK))
    )
    return repartitioned_df.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _grow_tree(
    blocks: RDD,
    newer: Sequence[RegressionTree],
    root_histogram: np.ndarray,
    learning_rate: float,
    max_depth: int,
) -> tuple[RegressionTree, dict[int, np.ndarray]]:
    """Grow the next tree and return it with the histograms of its nodes above the last level."""
    tree = RegressionTree(learning_rate, {}, {}, {})
    histograms = {1: root_histogram}
    _record_node_stats(tree, 1, root_histogram[:, 0].sum(axis=1))
    for level in range(max_depth):
        level_histograms = (
            _compute_child_histograms(blocks, newer, tree, level, histograms)
            if level
            else {1: root_histogram}
        )
        for node, histogram in level_histograms.items():
            _split_node(tree, node, histogram)
        histograms |= level_histograms
    return tree, histograms


def _next_root_histogram(
    tree: RegressionTree, histograms: dict[int, np.ndarray]
) -> np.ndarray:
    """Derive the root histogram after applying ``tree``, which subtracts each leaf's value from all its residuals."""
    counts, sums = histograms[1]
    return np.stack(
        [
            counts,
            sums
            - sum(
                value * histograms[leaf][0]
                for leaf, value in _leaf_values(tree).items()
            ),
        ]
    )


def _measure(
    blocks: RDD,
    newer: Sequence[RegressionTree] = (),
    tree: RegressionTree | None = None,
    nodes: Sequence[int] = (1,),
) -> np.ndarray:
    """Aggregate the histograms of the given tree ``nodes`` in one pass over the blocks."""
    partial_histograms = blocks.mapPartitions(
        functools.partial(_compute_histograms, newer=newer, tree=tree, nodes=nodes)
    )
    if blocks.getNumPartitions() > _MAX_COLLECTED_HISTOGRAMS:
        return partial_histograms.treeReduce(operator.add)
    return sum(partial_histograms.collect())


def _compute_histograms(
    blocks: Iterable[Block],
    newer: Sequence[RegressionTree],
    tree: RegressionTree | None,
    nodes: Sequence[int],
) -> Iterator[np.ndarray]:
    """Yield each node's row counts and residual sums by feature and bin. Blocks without residuals are only counted."""
    _prepare_worker()
    group_histograms = None
    for block in blocks:
        if group_histograms is None:
            lengths = {
                group: 2 ** (shift + bits) for group, shift, bits in block.fields
            }
            dtype = float if block.residuals is None else complex
            group_histograms = {
                node: [np.zeros(length, dtype) for length in lengths.values()]
                for node in nodes
            }
        for node in nodes:
            node_block = _update_residuals(_select_node_rows(block, tree, node), newer)
            weights = 1.0
            if node_block.residuals is not None:
                # Complex weights accumulate the row count (real) and residual sum (imaginary) in one addition.
                weights = np.ones(len(node_block.residuals), complex)
                weights.imag = node_block.residuals
            for histogram, cells in zip(group_histograms[node], node_block.cells):
                np.add.at(histogram, cells.astype(np.intp), weights)
    if group_histograms:
        yield np.stack(
            [
                _marginalize_by_feature(block.fields, group_histograms[node])
                for node in nodes
            ]
        )


@functools.cache
def _prepare_worker() -> None:
    """Tune memory management for hundreds of short tasks. Runs once per Python worker."""
    # A worker runs garbage collection after every task, and scanning imported modules can take longer than the task.
    gc.freeze()
    # After freeing an array this large, glibc retains its heap instead of faulting in new pages for every block.
    np.empty(_WORKING_BYTES, np.uint8)


def _select_node_rows(block: Block, tree: RegressionTree | None, node: int) -> Block:
    if node == 1:
        return block
    path = [node >> shift for shift in range(node.bit_length() - 1)]
    split_masks = [
        block.exceeds(*tree.splits[child // 2]) == bool(child % 2) for child in path
    ]
    return block.take(np.flatnonzero(functools.reduce(operator.and_, split_masks)))


def _marginalize_by_feature(
    fields: Sequence[FeatureBitField], group_histograms: Sequence[np.ndarray]
) -> np.ndarray:
    marginals = np.zeros(
        (len(fields), 2 ** max(field.bits for field in fields)), complex
    )
    remaining = list(group_histograms)
    for feature, (group, _, bits) in reversed(list(enumerate(fields))):
        joint_histogram = remaining[group].reshape(2**bits, -1)
        marginals[feature, : 2**bits], remaining[group] = joint_histogram.sum(
            axis=1
        ), joint_histogram.sum(axis=0)
    return np.stack([marginals.real, marginals.imag])


def _compute_child_histograms(
    blocks: RDD,
    newer: Sequence[RegressionTree],
    tree: RegressionTree,
    level: int,
    parent_histograms: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Compute the node histograms at ``level``. Each larger child is derived as its parent minus its sibling."""
    parents = [node for node in tree.splits if node.bit_length() == level]
    smaller_children = [
        min(2 * node, 2 * node + 1, key=tree.sizes.get) for node in parents
    ]
    histograms = {}
    for child, histogram in zip(
        smaller_children,
        _measure(blocks, newer, tree, smaller_children) if smaller_children else (),
    ):
        histograms[child], histograms[child ^ 1] = (
            histogram,
            parent_histograms[child // 2] - histogram,
        )
    return histograms


def _split_node(tree: RegressionTree, node: int, histogram: np.ndarray) -> None:
    """Apply the split that most reduces the node's squared error, if any does. Ties go to the first candidate."""
    # Histogram subtraction can leave rounding errors in empty bins.
    left = np.where(histogram[0] > 0, histogram, 0).cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * mean_diff**2
    feature, threshold_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature, threshold_bin] > 0:
        tree.splits[node] = feature, threshold_bin
        _record_node_stats(tree, 2 * node, left[:, feature, threshold_bin])
        _record_node_stats(tree, 2 * node + 1, right[:, feature, threshold_bin])


def _record_node_stats(tree: RegressionTree, node: int, totals: np.ndarray) -> None:
    row_count, residual_sum = totals.tolist()
    tree.sizes[node], tree.means[node] = int(row_count), residual_sum / row_count


def _leaf_values(tree: RegressionTree) -> dict[int, float]:
    """Return each leaf's contribution to the prediction."""
    return {
        node: tree.rate * mean
        for node, mean in tree.means.items()
        if node not in tree.splits
    }


def _route_rows(tree: RegressionTree, block: Block, depth: int) -> np.ndarray:
    """Return each row's node index at ``depth``. Rows that reach a leaf earlier keep taking the left branch."""
    nodes = np.ones(block.cells.shape[1], np.min_scalar_type(2 ** (depth + 1) - 1))
    for level in range(depth):
        goes_right = np.zeros(len(nodes), bool)
        for node, split in tree.splits.items():
            if node.bit_length() == level + 1:
                goes_right |= (nodes == node) & block.exceeds(*split)
        nodes += nodes + goes_right.view(np.uint8)
    return nodes


def _update_residuals(block: Block, trees: Sequence[RegressionTree]) -> Block:
    residuals = block.residuals
    for tree in trees:
        depth = max(tree.splits, default=0).bit_length()
        leaf_values = np.zeros(2 ** (depth + 1))
        for leaf, value in _leaf_values(tree).items():
            leaf_values[leaf << (depth + 1 - leaf.bit_length())] = value
        residuals = residuals - leaf_values.take(
            _route_rows(tree, block, depth), mode="clip"
        )
    return block._replace(residuals=residuals)
