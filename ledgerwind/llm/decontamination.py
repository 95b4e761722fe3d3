"""Benchmark decontamination using Wu-Manber multi-pattern search (Wu and Manber, 1994).

The search operates on word tokens, and the patterns are the word n-grams of the benchmark items. Size-bounded
search tables are shipped to every task, so scanning the documents requires no shuffle.
"""

import functools
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from ledgerwind.functions.columns import named
from ledgerwind.llm.batches import map_texts, struct_array, expand_struct
from ledgerwind.llm.texts import (
    HASH_MULTIPLIER,
    WordSpans,
    build_byte_class_table,
    expand_ranges,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from ledgerwind.operators.joins import find_hot_keys, lookup_join, size_aware_join
from ledgerwind.workspace import stored

WINDOW_WORDS = 10
MAX_TABLE_BYTES = 4 << 20

_WORD_BYTE_CLASSES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)
_BLOCK_WORDS = 3
_LANE_WORDS = 256
_COMPARISON_BATCH_SIZE = 1 << 18

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Search each document's full text for n-grams from a benchmark with ``item_id`` and ``text`` columns.

    Text is split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased. Each n-gram is
    ``window`` consecutive words of an item. A shorter item is matched in full, and one with no words is ignored.

    Adds ``n_words``, ``hit_words`` (the positions of all matched words) and ``item_ids`` (the matched item IDs,
    as sorted distinct strings), replacing any existing columns with those names. Null text has zero words,
    duplicate rows are preserved, and an empty benchmark matches nothing. An item with a null ID still matches
    but is omitted from ``item_ids``.

    A benchmark larger than ``max_table_bytes`` is searched in chunks, with one scan of the documents per chunk.
    Only the hits are materialized between scans, and they are joined back once.
    """
    search_expr, prior_hits_df = _search_in_chunks(
        documents, benchmark, text, window, max_table_bytes
    )
    if prior_hits_df is None:
        return expand_struct(documents, search_expr)

    result_col = f"findings_{uuid.uuid4().hex}"
    digest_col = f"{result_col}_digest"
    prior_hits_col = f"{result_col}_earlier"
    array_fields = ("hit_words", "item_ids")
    hits_agg = struct(
        *[flatten(collect_list(name)).alias(name) for name in array_fields]
    ).alias(prior_hits_col)
    hits_df = stored(
        prior_hits_df.groupBy(col("digest").alias(digest_col)).agg(hits_agg), "hits"
    )
    keyed_df = documents.withColumn(digest_col, _digest(text))
    result_df = lookup_join(
        keyed_df, hits_df, [digest_col], hot_keys=find_hot_keys(keyed_df, [digest_col])
    ).withColumn(result_col, search_expr)

    def merge_hits(name: str) -> Column:
        return sort_array(
            array_union(
                col(result_col)[name], coalesce(col(prior_hits_col)[name], array())
            )
        )

    output_columns = {
        "n_words": col(result_col)["n_words"],
        **{name: merge_hits(name) for name in array_fields},
    }
    return result_df.withColumns(output_columns).drop(
        result_col, digest_col, prior_hits_col
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, with all columns unchanged."""
    packed_df = documents.select(struct("*").alias("row"), named(text).alias("text"))
    search_expr, prior_hits_df = _search_in_chunks(
        packed_df, benchmark, "text", window, max_table_bytes
    )
    if prior_hits_df is not None:
        contaminated_digests_df = stored(
            prior_hits_df.select("digest").distinct(), "hits"
        )
        packed_df = size_aware_join(
            packed_df.withColumn("digest", _digest("text")),
            contaminated_digests_df,
            ["digest"],
            "left_anti",
        )
    return (
        packed_df.withColumn("findings", search_expr)
        .filter(size("findings.hit_words") == 0)
        .select("row.*")
    )


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as the rows of a token ID matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        self.bits = max(16, (32 * len(patterns)).bit_length())
        token_ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        last_block_offset = self.length - self.block

        # Shift table: how far the search can skip for each block without passing the end of a pattern containing it.
        self.shifts = np.full(
            1 << self.bits, last_block_offset + 1, np.min_scalar_type(self.length)
        )
        for offset in range(last_block_offset + 1):
            self.shifts[self._hash(token_ids, starts + offset)] = (
                last_block_offset - offset
            )

        keys = self._bucket_keys(token_ids, starts)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def find(self, token_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, pattern IDs)."""
        starts = self._unskippable(token_ids)
        keys = self._bucket_keys(token_ids, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        batch_boundaries = (
            np.flatnonzero(
                np.diff(
                    np.cumsum(bucket_ends - bucket_starts) // _COMPARISON_BATCH_SIZE
                )
            )
            + 1
        )
        for batch in np.split(np.arange(len(starts)), batch_boundaries):
            candidates, entries = expand_ranges(
                bucket_starts[batch], bucket_ends[batch]
            )
            positions = starts[batch][candidates]
            pattern_ids = self.bucketed[entries]
            is_match = (
                token_ids[positions[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            yield positions[is_match], pattern_ids[is_match]

    def _unskippable(self, token_ids: np.ndarray) -> np.ndarray:
        """Return candidate start positions, where the shift is zero. The scan is vectorized with one cursor per lane."""
        num_starts = max(0, len(token_ids) - self.length + 1)
        cursors = np.arange(0, num_starts, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._hash(token_ids, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket_keys(self, token_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (the bucket) and the prefix hash (the sort key within the bucket) into one key."""
        return self._hash(
            token_ids, starts + self.length - self.block
        ) << self.bits | self._hash(token_ids, starts)

    def _hash(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash the block starting at each position to a table index."""
        block_tokens = (token_ids[positions + offset] for offset in range(self.block))
        return functools.reduce(
            lambda acc, token: (acc + token) * HASH_MULTIPLIER,
            block_tokens,
            HASH_MULTIPLIER,
        ) >> (64 - self.bits)


class BenchmarkSearch:
    """N-gram index of benchmark items. Each pattern length has its own tables, so short items do not limit all shifts."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int) -> None:
        words = _tokenize_words([text for _, text in items])
        self.vocabulary = words.strings().unique()
        item_ids = sorted({item_id for item_id, _ in items} - {None})
        self.names = pa.array(item_ids, pa.string())
        index_by_id = {item_id: index for index, item_id in enumerate(item_ids)}
        item_indices = np.array(
            [index_by_id.get(item_id, -1) for item_id, _ in items], np.int64
        )

        self.tables = []
        token_ids = self._symbols(words)
        lengths = np.minimum(np.diff(words.offsets), window)
        for length in np.unique(lengths[lengths > 0]):
            item_rows = np.flatnonzero(lengths == length)
            source_indices, starts = expand_ranges(
                words.offsets[item_rows], words.offsets[item_rows + 1] - length + 1
            )
            patterns, pattern_ids = np.unique(
                sliding_window_view(token_ids, length)[starts],
                axis=0,
                return_inverse=True,
            )
            ngram_items = item_indices[item_rows[source_indices]]
            inverted_index = _distinct_per_segment(
                pattern_ids[ngram_items >= 0],
                ngram_items[ngram_items >= 0],
                len(patterns),
            )
            self.tables.append((WuManber(patterns), *inverted_index))

    def search(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = _tokenize_words(texts)
        token_ids = self._symbols(words)
        text_indices = offsets_to_segment_ids(words.offsets)
        hit_mask = np.zeros(len(token_ids), bool)
        matched_texts = [text_indices[:0]]
        matched_items = [text_indices[:0]]
        for matcher, postings, posting_offsets in self.tables:
            for starts, pattern_ids in matcher.find(token_ids):
                in_same_text = (
                    text_indices[starts] == text_indices[starts + matcher.length - 1]
                )
                hit_mask[starts[in_same_text, None] + np.arange(matcher.length)] = True
                pattern_ids, pattern_offsets = _distinct_per_segment(
                    text_indices[starts[in_same_text]],
                    pattern_ids[in_same_text],
                    len(texts),
                )
                match_indices, posting_indices = expand_ranges(
                    posting_offsets[pattern_ids], posting_offsets[pattern_ids + 1]
                )
                matched_texts.append(
                    offsets_to_segment_ids(pattern_offsets)[match_indices]
                )
                matched_items.append(postings[posting_indices])

        hit_indices = np.flatnonzero(hit_mask)
        positions = (hit_indices - words.offsets[text_indices[hit_indices]]).astype(
            np.int32
        )
        item_indices, item_offsets = _distinct_per_segment(
            np.concatenate(matched_texts), np.concatenate(matched_items), len(texts)
        )
        return struct_array(
            n_words=np.diff(words.offsets),
            hit_words=list_array(
                positions, np.searchsorted(hit_indices, words.offsets)
            ),
            item_ids=list_array(self.names.take(item_indices), item_offsets),
        )

    def _symbols(self, words: WordSpans) -> np.ndarray:
        """Encode words as benchmark vocabulary IDs. Out-of-vocabulary words share an extra ID that no pattern uses."""
        token_ids = pc.index_in(words.strings(), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        return token_ids.to_numpy().view(np.uint32)


def _tokenize_words(texts: Sequence[bytes]) -> WordSpans:
    return split_words([text.lower() for text in texts], _WORD_BYTE_CLASSES)


def _distinct_per_segment(
    segment_ids: np.ndarray, values: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate values within each segment. Return the values and the segment offsets."""
    pairs = np.unique(segment_ids.astype(np.int64) << 32 | values)
    return pairs & 0xFFFFFFFF, sizes_to_offsets(
        np.bincount(pairs >> 32, minlength=num_segments)
    )


def _search_in_chunks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    window: int,
    max_bytes: int,
) -> tuple[Column, DataFrame | None]:
    """Return the last chunk's search expression and the hits from any prior chunks (one row per chunk and digest)."""
    search_expr, hit_dfs = None, []
    for items in _iter_benchmark_chunks(benchmark, max_bytes):
        if search_expr is not None:
            result_df = documents.select(
                named(text_col).alias("text"), search_expr.alias("found")
            ).select("text", "found.*")
            contaminated_df = result_df.filter(size("hit_words") > 0).withColumn(
                "digest", _digest("text")
            )
            hit_dfs.append(
                stored(
                    contaminated_df.select(
                        "digest", "hit_words", "item_ids"
                    ).distinct(),
                    "hits",
                )
            )
        search_expr = map_texts(
            BenchmarkSearch(items, window).search,
            named(text_col),
            _CONTAMINATION_SCHEMA,
        )
    return search_expr, functools.reduce(DataFrame.union, hit_dfs) if hit_dfs else None


def _digest(text_col: str) -> Column:
    return unhex(sha2(named(text_col).cast("string"), 256))


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield the benchmark items in one or more chunks. Only a single-item chunk can exceed ``max_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    chunk, chunk_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(text) + len(item_id or "") + 1
        if chunk and chunk_size + item_size > max_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_size += item_size
    yield chunk
