"""Near-duplicate detection using SimHash (Charikar, 2002) and a grid range join on segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments' popcounts.
Flipping a bit changes one coordinate by 1, so Manhattan distance is a lower bound on Hamming distance.

The boundaries between adjacent coordinate values are assigned round-robin to ``period`` bands. Points within
distance ``d`` are separated by boundaries from at most ``d`` bands. One grid is built for each combination of
``d`` omitted bands, so such points share a cell in at least one grid. Only points in the same cell are
compared, first by Manhattan distance and then by exact Hamming distance, with no false negatives.

Popcounts are unary-encoded within each segment's bits. Each bit of a point then indicates its side of one
boundary, a cell is the point ANDed with a grid mask, and Manhattan distance is the number of differing bits.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ledgerwind.functions.columns import ColumnOrName, array_literal, named
from ledgerwind.llm.batches import Batches, map_batches, map_texts, rebatch_by_group
from ledgerwind.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from ledgerwind.operators.joins import size_aware_join
from ledgerwind.workspace import stored

SHINGLE_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_ROW_BATCH_SIZE = 1 << 16
_SAMPLES_PER_HOT_CELL = 128


@dataclass(frozen=True)
class SimHashSettings:
    """Matching criteria and tuning parameters for near-duplicate detection.

    ``segment_bits`` (a divisor of 64 up to 32) and the two cell sizes affect performance only, not the result.
    Grids are sized so that a fingerprint is expected to share a cell with at most ``mean_cell_rows`` others.
    Cells with more than about ``max_cell_rows`` rows are split across tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    mean_cell_rows: float = 256
    max_cell_rows: int = 4096


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched normally. Rows with duplicate keys remain separate documents. ``component_id``
    is null only if every key in the group is null. Other columns are ignored, and empty input yields empty output.
    """
    fingerprints = documents.select(
        named(key).alias("key"),
        simhash(text, settings.shingle_words).alias("fingerprint"),
    )
    members = _assign_groups(fingerprints, settings)
    groups = members.groupBy("group").agg(
        F.min("key").alias("lowest"), F.count("*").alias("size")
    )
    labelled = size_aware_join(
        members, stored(groups.filter("size > 1"), "groups"), ["group"]
    )
    return labelled.select(
        col("key").alias(key),
        "fingerprint",
        coalesce("lowest", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest key is kept, with nulls last. Ties are broken by row content, and identical rows are
    deduplicated. ``documents`` is scanned more than once, but grouping uses only keys and hashes.
    """
    id_cols = ["key", "text_hash"]
    rows = documents.select(
        named(key).alias("key"),
        xxhash64(named(text)).alias("text_hash"),
        struct("*").alias("row"),
    )
    fingerprints = rows.select(
        *id_cols, simhash(col("row")[text], settings.shingle_words).alias("fingerprint")
    )
    members = _assign_groups(fingerprints, settings)
    canonical = F.min(struct(isnull("key").alias("nameless"), *id_cols)).alias("first")
    groups = stored(
        members.groupBy("group")
        .agg(canonical, F.count("*").alias("size"))
        .filter("size > 1"),
        "groups",
    )

    is_canonical = col("key").eqNullSafe(col("first.key")) & (
        col("text_hash") == col("first.text_hash")
    )
    counts = (
        size_aware_join(members, groups, ["group"], "inner")
        .groupBy(*id_cols, is_canonical.alias("stays"))
        .count()
    )
    duplicates = stored(counts.filter(~col("stays") | (col("count") > 1)), "removed")
    deduped = size_aware_join(
        rows, duplicates.select(*id_cols), id_cols, "left_anti", nulls_match=True
    ).select("row")

    tied_ids = duplicates.filter("stays").select(*id_cols)
    if not tied_ids.isEmpty():
        ties = size_aware_join(
            rows, tied_ids, id_cols, "left_semi", nulls_match=True
        ).groupBy(*id_cols)
        deduped = deduped.union(
            ties.agg(min_by("row", xxhash64(to_json("row"))).alias("row")).select("row")
        )
    return deduped.select("row.*")


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as a long, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(hash_batch, text, "bigint")


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(high, low)`` edges between distinct fingerprints that preserve the near-duplicate components."""
    masks = array_literal(build_grid_masks(fingerprints.count(), settings), "bigint")

    def assign_cells(df: DataFrame) -> DataFrame:
        points = df.select(
            embed_fingerprint(col("fingerprint"), settings.segment_bits).alias("point"),
            "fingerprint",
        )
        cell = xxhash64("mask", col("point").bitwiseAND(col("mask")))
        return points.withColumn("mask", explode(masks)).select(
            cell.alias("cell"), *points.columns
        )

    # Exact cell counts would shuffle as much as the search itself. Sampled estimates are enough to handle skew.
    sample_factor = max(1, settings.max_cell_rows // _SAMPLES_PER_HOT_CELL)
    sample = fingerprints.filter(pmod(F.hash("fingerprint"), sample_factor) == 0)
    cell_sizes = (
        assign_cells(sample)
        .groupBy("cell")
        .agg((F.count("*") * sample_factor).alias("size"))
    )
    cells = _split_crowded(
        assign_cells(fingerprints), cell_sizes, settings.max_cell_rows
    )

    def find_edges(batches: Batches) -> Batches:
        for columns in rebatch_by_group(batches, _ROW_BATCH_SIZE):
            yield _find_edges_within_cells(*columns, settings.max_distance)

    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"), find_edges, EDGE_SCHEMA
    )


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by unary-encoding the popcount of each segment."""
    one = lit(1).cast("bigint")
    segment_mask = lit((1 << segment_bits) - 1)

    def add_coordinate(point: Column, shift: Column) -> Column:
        count = bit_count(
            call_function("shiftrightunsigned", fingerprint, shift).bitwiseAND(
                segment_mask
            )
        )
        return point.bitwiseOR(
            call_function(
                "shiftleft", call_function("shiftleft", one, count) - 1, shift
            )
        )

    return aggregate(
        array_literal(range(0, _FINGERPRINT_BITS, segment_bits), "int"),
        one - 1,
        add_coordinate,
    )


def build_grid_masks(n_rows: int, settings: SimHashSettings) -> list[int]:
    """Return each grid's boundaries as a signed bitmask, using the fewest grids that meet the target cell size."""
    width = settings.segment_bits
    tail_probs = [
        sum(math.comb(width, k) for k in range(bit + 1, width + 1)) / 2**width
        for bit in range(width)
    ]
    # Probability that two random fingerprints fall on the same side of every boundary, assuming independent boundaries.
    collision_prob = math.prod(p**2 + (1 - p) ** 2 for p in tail_probs) ** (
        _FINGERPRINT_BITS // width
    )
    period = settings.max_distance + 2
    while (
        n_rows * collision_prob ** (1 - settings.max_distance / period)
        > settings.mean_cell_rows
        and period < _FINGERPRINT_BITS
    ):
        period += 1
    band_sets = itertools.combinations(range(period), period - settings.max_distance)
    masks = [
        sum(1 << bit for bit in range(_FINGERPRINT_BITS) if bit % period in bands)
        for bands in band_sets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    ]
    digests = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(SHINGLE_SEED),
    )
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_groups(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each row's component. Only distinct fingerprints are searched."""
    df = stored(df, "fingerprints")
    distinct = stored(df.select("fingerprint").distinct(), "fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(distinct, settings)
    ).withColumnRenamed("node", "fingerprint")
    return size_aware_join(df, roots, ["fingerprint"]).withColumn(
        "group", coalesce("root", "fingerprint")
    )


def _split_crowded(cells: DataFrame, cell_sizes: DataFrame, max_rows: int) -> DataFrame:
    """Salt skewed cells into blocks of about ``max_rows / 2`` rows and create one cell per pair of blocks."""
    n_blocks = ceil(2 * col("size") / max_rows).alias("blocks")
    hot_cells = stored(
        cell_sizes.filter(col("size") > max_rows).select("cell", n_blocks), "crowded"
    )
    if hot_cells.isEmpty():
        return cells
    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), block)
    paired = size_aware_join(cells, hot_cells, ["cell"]).withColumn(
        "other", explode_outer(other_blocks)
    )
    salted_cell = xxhash64(
        "cell", least(block, other_block), greatest(block, other_block)
    )
    return paired.select(salted_cell.alias("cell"), "point", "fingerprint")


def _find_edges_within_cells(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare rows pairwise within each cell. Matches are unioned incrementally to avoid materializing all pairs."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(cells))
    remaining_in_cell = np.searchsorted(cells, cells, "right") - rows - 1
    pending_edges = []
    n_pending = 0
    max_gap = remaining_in_cell.max()
    for gap in range(1, max_gap + 1):
        rows = rows[remaining_in_cell[rows] >= gap]
        candidates = rows[
            _hamming_distance(points[rows], points[rows + gap]) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(fingerprints[candidates], fingerprints[candidates + gap])
            <= max_distance
        ]
        pending_edges.append(node_indices[np.stack([matches, matches + gap])])
        n_pending += len(matches)
        if n_pending > len(nodes) or gap == max_gap:
            union_sets(roots, *np.hstack(pending_edges))
            pending_edges, n_pending = [], 0
    return build_star_edges(nodes, roots)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
