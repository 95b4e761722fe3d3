"""Size-limited samples of untruncated texts for training the classifiers.

Rows are sampled by content hash, so the same table produces the same sample, and the same model,
regardless of partitioning.
"""

import bisect
import itertools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from ledgerwind.functions.columns import ColumnOrName, as_column
from ledgerwind.llm.batches import to_utf8_bytes

NUM_FOLDS = 5


class SampleLimits(NamedTuple):
    """The maximum row count and total text size, in bytes, of a sample."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


class TrainingExamples(NamedTuple):
    """Labelled UTF-8 texts in memory, in a deterministic pseudorandom order."""

    texts: list[bytes]
    labels: np.ndarray


def held_out(key: ColumnOrName) -> Column:
    """Return whether a key is in the 20% holdout set used for evaluation. Null keys are never held out."""
    return (crc32(as_column(key).cast("string")) % NUM_FOLDS).eqNullSafe(0)


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits = SampleLimits(),
    join_key: str = "doc_id",
) -> DataFrame:
    """Sample up to ``limits.rows`` labels and join them to the documents, returning ``text`` and ``label``.

    Only the sampled labels are broadcast, so no text is shuffled. Rows with a null label or join key are dropped.
    """
    valid_labels_df = (
        labels.select(join_key, col(label).alias("label")).dropna().distinct()
    )
    sampled_labels_df = valid_labels_df.orderBy(
        xxhash64(join_key), join_key, "label"
    ).limit(limits.rows)
    return (
        documents.select(join_key, "text")
        .join(broadcast(sampled_labels_df), join_key)
        .drop(join_key)
    )


def sample_rows(df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample distinct rows whose ``text`` fits ``limits``, adding the sampling hash as ``draw``. Reads ``df`` twice."""
    text_size = zeroifnull(octet_length("text"))
    hashed_df = df.withColumn("draw", xxhash64(*df.columns)).filter(
        text_size <= limits.text_bytes
    )
    candidates = (
        hashed_df.select("draw", text_size.alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(limits.rows)
        .collect()
    )
    num_sampled = bisect.bisect_right(
        list(itertools.accumulate(row.size for row in candidates)), limits.text_bytes
    )
    is_sampled = (
        col("draw") <= candidates[num_sampled - 1].draw if num_sampled else lit(False)
    )
    return hashed_df.filter(is_sampled).distinct()


def collect_examples(
    df: DataFrame, text: str, label: str, limits: SampleLimits
) -> TrainingExamples:
    """Collect a deduplicated sample of the rows with an integer label to the driver."""
    examples = df.select(
        col(text).cast("string").alias("text"), col(label).cast("int").alias("label")
    )
    sample = (
        sample_rows(examples.dropna(subset="label"), limits).toArrow().sort_by("draw")
    )
    return TrainingExamples(to_utf8_bytes(sample["text"]), sample["label"].to_numpy())
