"""Merge-on-read tables for keyed data whose changes are too scattered for partitioning to keep rewrites small."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.sources import files
from ledgerwind.sources.tables import VersionedTable

LAYER = "layer"
MIN_COMPACTION_LAYERS = 4


@dataclass(frozen=True)
class JournaledTable:
    """A base snapshot (layer 0) plus delta layers holding each later batch's net changes, merged on read.

    An append writes only the batch and usually reads no existing data. Once several newer layers together reach
    the size of an older one, they are compacted into it. Both write amplification and the number of layers
    therefore grow logarithmically with table size.

    ``schema`` describes a change record. ``net`` reduces changes from several layers to one per key, treating a
    higher ``LAYER`` as more recent. ``apply(snapshot, changes)`` returns the snapshot with those net changes applied.
    """

    spark: SparkSession
    path: str
    schema: str
    net: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def layers(self) -> VersionedTable:
        """The underlying table that stores the layers and their commit labels and notes."""
        return VersionedTable(
            self.spark, self.path, f"{self.schema}, {LAYER} int", partition_by=LAYER
        )

    def start(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot if the table has no commits yet."""
        if not self.layers.last_commit().number:
            self.layers.set_partition(0, snapshot_df)

    def read(self) -> DataFrame:
        """Return the current rows by applying the delta layers to the snapshot."""
        df = self.layers.read(["0"])
        delta_layers = self.layers.folders().keys() - {"0"}
        if delta_layers:
            df = self.apply(df, self.net(self.layers.read(delta_layers)))
        return df.drop(LAYER)

    def append(self, changes_df: DataFrame, label: str = "", **notes: int) -> None:
        """Atomically append a batch with one change per key. Replaying a labelled batch is a no-op."""
        if not self.layers.has_label(label):
            self.layers.set_partition(
                self._compact() + 1, changes_df, label=label, **notes
            )

    def _compact(self) -> int:
        """Compact eligible layers without changing the table's contents, and return the highest layer number."""
        layer_sizes = {
            int(layer): files.total_size(self.spark, folder)
            for layer, folder in self.layers.folders().items()
        }
        top_layer = max(layer_sizes, default=0)
        target_layer = find_layer_to_compact(
            [layer_sizes.get(layer, 0) for layer in range(top_layer + 1)]
        )
        if target_layer is None:
            return top_layer
        input_layers = [str(layer) for layer in range(target_layer, top_layer + 1)]
        self.layers.set_partition(
            target_layer,
            self.net(self.layers.read(input_layers)) if target_layer else self.read(),
            input_layers,
        )
        return target_layer


def find_layer_to_compact(layer_sizes: Sequence[int]) -> int | None:
    """Return the oldest layer with ``MIN_COMPACTION_LAYERS`` or more newer ones totalling at least its size, if any."""
    candidates = range(len(layer_sizes) - MIN_COMPACTION_LAYERS)
    return next(
        (
            layer
            for layer in candidates
            if layer_sizes[layer] <= sum(layer_sizes[layer + 1 :])
        ),
        None,
    )
