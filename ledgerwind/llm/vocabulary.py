"""Tokenizer loading and per-word token ID caching.

A small set of words makes up most of a corpus. When a tokenizer encodes words independently, each Python worker
tokenizes a word once and looks up the cached IDs for later occurrences.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwind.llm.texts import build_byte_class_table, concat_lists, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each slice scans the whole cache once, so slices are larger than usual.
SLICE_BYTES = 2 << 20
CACHE_BYTES = 16 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_ENCODE_BATCH_SIZE = 4096

# Words end at whitespace, and where closing punctuation follows an ASCII letter or digit.
_CLOSING_PUNCTUATION_PATTERN = rb"""[.,;:!?)"]"""
_WORD_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z]", _CLOSING_PUNCTUATION_PATTERN, rb"\S"
)
_WORD_TO_PUNCTUATION_BOUNDARY = (1, 2)

# Pre-tokenizers that split at all of these word boundaries, and normalizers that never operate across them.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

EncodeFn = Callable[[list[str]], pa.ListArray]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors do not need the file."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_TOKENIZER}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def encodes_words_separately(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is guaranteed to encode each word independently and case-insensitively."""
    spec = json.loads(tokenizer_json)
    pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    return (
        any(step in _WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and _LOWERCASE in normalizers
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(
            token.isalpha()
            or re.search(rb"\s|" + _CLOSING_PUNCTUATION_PATTERN, token.encode())
            for token in added_tokens
        )
    )


class TokenIdCache:
    """LRU cache of token IDs, limited to ``max_bytes`` of Arrow arrays. Cache state never affects results."""

    def __init__(self, encode: EncodeFn, max_bytes: int = CACHE_BYTES) -> None:
        self.encode, self.max_bytes = encode, max_bytes
        self.strings = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)
        self.last_used = np.empty(0, np.int32)
        self.clock = 0

    def lookup(self, unique_strings: pa.Array) -> pa.ListArray:
        """Return the token IDs for each of ``unique_strings``, encoding and caching any misses."""
        # Hash the smaller input and scan the cache, so the cache needs no hash table of its own.
        input_indices = pc.index_in(self.strings, unique_strings)
        cache_indices = np.full(len(unique_strings), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self.strings) + np.arange(len(misses))
            uncached = unique_strings.take(misses)
            batches = (
                uncached[start : start + _ENCODE_BATCH_SIZE]
                for start in range(0, len(uncached), _ENCODE_BATCH_SIZE)
            )
            ids = [
                self.encode(batch.to_numpy(zero_copy_only=False).tolist())
                for batch in batches
            ]
            self.strings, self.ids = pa.concat_arrays(
                [self.strings, uncached]
            ), pa.concat_arrays([self.ids, *ids])
            self.last_used = np.pad(self.last_used, (0, len(misses)))

        self.clock += 1
        self.last_used[cache_indices] = self.clock
        token_ids = self.ids.take(cache_indices)
        while (
            len(self.strings) and self.strings.nbytes + self.ids.nbytes > self.max_bytes
        ):
            keep_indices = np.argsort(self.last_used, kind="stable")[
                len(self.strings) // 4 + 1 :
            ]
            self.strings, self.ids, self.last_used = (
                self.strings.take(keep_indices),
                self.ids.take(keep_indices),
                self.last_used[keep_indices],
            )
        return token_ids


class TextEncoder:
    """Tokenizes texts with ``encode``, using a per-word cache when that gives the same IDs as encoding whole texts."""

    def __init__(
        self, encode: EncodeFn, by_word: bool, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self.encode = encode
        self.cache = TokenIdCache(encode, cache_bytes) if by_word else None

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        decoded = [text.decode(errors="replace") for text in texts]
        if self.cache is None:
            return self.encode(decoded)
        words = split_words(
            [text.encode() for text in decoded],
            _WORD_BYTE_CLASSES,
            _WORD_TO_PUNCTUATION_BOUNDARY,
        )
        raw_words = words.strings().view(pa.string()).dictionary_encode()
        # Case can affect how combining marks compose, so only purely alphabetic words get a lowercased cache key.
        is_alpha = pc.utf8_is_alpha(raw_words.dictionary)
        cache_keys = pc.if_else(
            is_alpha, pc.ascii_lower(raw_words.dictionary), raw_words.dictionary
        ).dictionary_encode()
        ids = self.cache.lookup(cache_keys.dictionary).take(
            cache_keys.indices.take(raw_words.indices)
        )
        return concat_lists(ids, words.offsets)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
