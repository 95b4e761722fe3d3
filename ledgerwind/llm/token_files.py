"""Parquet storage for a tokenized corpus, optimized for selective reads.

``<path>/tokens`` is range-partitioned by document key into files, or *shards*, with these columns:

- ``doc_id``, sorted ascending;
- ``shard``, ``offset`` and ``end``: the document's shard and its token range within that shard;
- ``token_ids``, a dictionary- or delta-encoded list column.

``<path>/shards`` is a manifest, written last, with one row per shard giving its global token offset. Row
groups and pages are kept small and have page indexes, so lookups by key or position decode few pages. Queries
on the other columns never read the token ids.
"""

import functools
import itertools
import os
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ledgerwind.functions.columns import named
from ledgerwind.llm.batches import Batches, to_utf8_bytes, map_batches, iter_slices
from ledgerwind.llm.texts import list_array
from ledgerwind.llm.vocabulary import (
    TOKEN_IDS_TYPE,
    TextEncoder,
    encodes_words_separately,
    read_tokenizer,
)
from ledgerwind.sources import files
from ledgerwind.values import create_dataframe

EOS_TOKEN_ID = 1

_SHARD_MANIFEST_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, start bigint"
_WORDS_PER_CALL = 512
# Word cache misses dominate the cost here, and the workers need little memory for anything else.
_SLICE_BYTES, _CACHE_BYTES = 4 << 20, 40 << 20


@dataclass(frozen=True)
class TokenLayout:
    """Token id encoding and Parquet row group and page sizes. A document never spans multiple pages."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 64

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. Format v2 delta-encodes all integer columns without a dictionary."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check page sizes much more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    eos_token_id: int = EOS_TOKEN_ID,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Encode each full text with ``tokenizers``, append ``eos_token_id`` and write to the new directory ``path``.

    Documents are sorted ascending by their integer ``key``, nulls last. Rows with duplicate keys are all written,
    ordered by text hash. A null or empty text produces only the EOS token, other columns are ignored, and empty
    input produces files with no rows. Texts are sorted before encoding because they are smaller than their ids.
    """
    definition = read_tokenizer(tokenizer)

    def encode(batches: Batches) -> Batches:
        encoder = load_encoder(definition)
        tokens_written = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                ids = encoder(to_utf8_bytes(batch["text"][chunk]))
                offsets = ids.offsets.to_numpy()
                values = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                positions = {
                    "offset": tokens_written + offsets[:-1],
                    "end": tokens_written + offsets[1:],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch[0][chunk],
                        **positions,
                        "token_ids": list_array(values, offsets),
                    }
                )
                tokens_written += len(values)

    df = documents.select(
        named(key).cast("bigint").alias("doc_id"),
        named(text).cast("string").alias("text"),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = map_batches(
        sorted_df,
        encode,
        "doc_id bigint, offset bigint, end bigint, token_ids array<int>",
    )
    writer = files.writer(
        encoded.withColumn("shard", spark_partition_id()), f"{path}/tokens", "error"
    )
    writer.options(**layout.writer_options()).parquet(f"{path}/tokens")
    _write_shard_manifest(documents.sparkSession, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` skip row groups and pages, and ``token_ids`` is read only if it is selected.
    """
    return _with_global_offsets(
        _read_tokens(spark, path), _read_shard_manifest(spark, path)
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids in the global range ``[start, end)``, with one row per overlapping document."""
    shards = _read_shard_manifest(spark, path).filter(
        (col("start") < end) & (col("start") + col("n_tokens") > start)
    )
    first, last = (
        shards.select(struct("shard", "start").alias("at"))
        .agg(F.min("at"), F.max("at"))
        .first()
    )
    in_range = lit(False)
    if first and start < end:
        after_start = (col("shard") > first.shard) | (col("end") > start - first.start)
        before_end = (col("shard") < last.shard) | (col("offset") < end - last.start)
        in_range = (
            col("shard").between(first.shard, last.shard) & after_start & before_end
        )
    documents = _with_global_offsets(_read_tokens(spark, path).filter(in_range), shards)
    low = greatest("start", lit(start))
    high = least(col("start") + col("n_tokens"), lit(end))
    ids = F.slice(
        "token_ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
    )
    return documents.select(
        "doc_id",
        low.alias("start"),
        (high - low).alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _write_shard_manifest(spark: SparkSession, path: str) -> None:
    """Write the shard manifest. Collecting one row per write task is safe, as the driver already tracked each task."""
    shard_stats = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(count("*"), F.max("end").alias("n_tokens"))
    )
    shard_stats = sorted(shard_stats.collect())
    starts = itertools.accumulate((shard.n_tokens for shard in shard_stats), initial=0)
    shards = create_dataframe(
        spark,
        [(*shard, start) for shard, start in zip(shard_stats, starts)],
        _SHARD_MANIFEST_SCHEMA,
    )
    files.writer(shards.coalesce(1), f"{path}/shards", "error").parquet(
        f"{path}/shards"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/tokens")


def _read_shard_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_MANIFEST_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(broadcast(shards.select("shard", "start")), "shard").select(
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        (col("end") - col("offset")).alias("n_tokens"),
        "token_ids",
    )


class _LibraryTokenizer:
    """Wrapper around ``tokenizers.Tokenizer`` with truncation, padding and special tokens disabled."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode_texts(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids."""
        return pa.array(map(self._ids, texts), TOKEN_IDS_TYPE)

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode each word. Alphabetic words are batched because per-call overhead costs as much as encoding a word."""
        is_alpha = np.array([word.isalpha() for word in words], bool)
        non_alpha_ids = self.encode_texts(list(itertools.compress(words, ~is_alpha)))
        batches = map(
            self._encode_together,
            itertools.batched(itertools.compress(words, is_alpha), _WORDS_PER_CALL),
        )
        indices = (
            np.where(
                is_alpha, len(non_alpha_ids) + np.cumsum(is_alpha), np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([non_alpha_ids, *batches]).take(indices)

    def _encode_together(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words in a single call and split the result on end-of-word tokens.

        Every word has at least one such token. If any word has more, fall back to encoding words individually.
        """
        ids = np.array(self._ids(" ".join(words)), np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self.encode_texts(words)
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> TextEncoder:
    """Load a ``tokenizers``-backed encoder. Reused Python workers keep it and its word cache across tasks."""
    tokenizer = _LibraryTokenizer(definition)
    by_word = encodes_words_separately(definition)
    return TextEncoder(
        tokenizer.encode_words if by_word else tokenizer.encode_texts,
        by_word,
        _CACHE_BYTES,
    )
