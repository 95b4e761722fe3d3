"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a tokenizer file.

Each pre-tokenized piece is stored as a doubly linked list of symbols. Adjacent pairs are popped from a priority
queue in merge rank order, skipping entries invalidated by earlier merges, so a piece of ``n`` symbols takes
``O(n log n)`` time. Decoding concatenates vocabulary strings.

Text is split by the file's own normalizer and pre-tokenizer, since the split depends on their Unicode tables.
"""

import functools
import heapq
import json
import re
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from ledgerwind.functions.columns import ColumnOrName, as_column
from ledgerwind.llm.batches import (
    to_utf8_bytes,
    map_slices,
    map_texts,
    struct_array,
    expand_struct,
)
from ledgerwind.llm.texts import concat_lists, list_array, sizes_to_offsets
from ledgerwind.llm.vocabulary import (
    TOKEN_IDS_TYPE,
    SLICE_BYTES,
    TokenIdCache,
    TextEncoder,
    encodes_words_separately,
    read_tokenizer,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Bytes that map to their own code point in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MERGED_SENTINEL = -1

Merges = Mapping[tuple[int, int], tuple[int, int]]


def encode_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is set, a ``decoded`` column with the round-tripped text.

    No special tokens, truncation or padding are applied. Null and empty texts produce no tokens and decode to an
    empty string. All rows are kept, existing output columns are overwritten, and empty input gives empty output.
    """
    definition = _validate_tokenizer(read_tokenizer(tokenizer))

    def encode_batch(texts: list[bytes]) -> pa.Array:
        codec = load_codec(definition)
        ids = codec.encode(texts)
        return (
            struct_array(token_ids=ids, decoded=codec.decode(ids))
            if decode
            else struct_array(token_ids=ids)
        )

    fields = (
        "token_ids: array<int>, decoded: string" if decode else "token_ids: array<int>"
    )
    return expand_struct(
        docs,
        map_texts(
            encode_batch, text_col, f"struct<{fields}>", size=SLICE_BYTES, streamed=True
        ),
    )


def decode_tokens(token_ids: ColumnOrName, tokenizer: str | None = None) -> Column:
    """Decode token ids to text, skipping null and out-of-vocabulary ids. A null array gives an empty string."""
    definition = _validate_tokenizer(read_tokenizer(tokenizer))
    return map_slices(
        lambda ids: load_codec(definition).decode(ids), as_column(token_ids), "string"
    )


def apply_merges(symbols: list[int], merges: Merges) -> list[int]:
    """Repeatedly merge the lowest-ranked pair, leftmost first on ties. ``merges`` maps pairs to (rank, new id)."""
    end = len(symbols)
    heap = [
        (*merge, pos)
        for pos, merge in enumerate(map(merges.get, zip(symbols, symbols[1:])))
        if merge
    ]
    heapq.heapify(heap)
    # A single sentinel terminates both ends of the linked list, since indexes ``end`` and -1 both point to it.
    symbols = [*symbols, _MERGED_SENTINEL]
    next_pos = list(range(1, end + 2))
    prev_pos = list(range(-1, end))
    while heap:
        rank, merged_id, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((symbols[pos], symbols[right])) != (rank, merged_id):
            continue
        symbols[pos], symbols[right] = merged_id, _MERGED_SENTINEL
        before, after = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[after] = after, pos
        if merge := merges.get((symbols[before], merged_id)):
            heapq.heappush(heap, (*merge, before))
        if merge := merges.get((merged_id, symbols[after])):
            heapq.heappush(heap, (*merge, pos))
    return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


class BpeCodec:
    """BPE encoder and decoder for one tokenizer. Caches token ids per word if possible, otherwise per piece."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self.alphabet = {
            token: token_id
            for token, token_id in vocabulary.items()
            if token[1:] in ("", self.suffix)
        }

        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        by_word = encodes_words_separately(definition)
        self.encode = TextEncoder(self._encode_strings, by_word)
        self.piece_cache = None if by_word else TokenIdCache(self._encode_pieces)

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.added).items()
        }
        self.byte_level = spec["decoder"] is not None
        self.known_ids = pa.array(id_to_token, pa.int32())
        self.spellings = pa.array(
            map(
                _token_to_bytes if self.byte_level else str.encode, id_to_token.values()
            ),
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, concatenating bytes for a byte-level decoder and joining with spaces otherwise."""
        vocab_indices = pc.index_in(ids.flatten(), self.known_ids)
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if vocab_indices.null_count:
            offsets = sizes_to_offsets(
                vocab_indices.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = list_array(self.spellings.take(vocab_indices.drop_null()), offsets)
        if not self.byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_utf8_bytes(pc.binary_join(tokens, b""))
            ],
            pa.string(),
        )

    def _encode_strings(self, strings: list[str]) -> pa.ListArray:
        pieces, offsets = [], [0]
        for string in strings:
            for part in self.split_added(string):
                if part in self.added:
                    pieces.append(part)
                elif part:
                    pieces += [
                        piece for piece, _ in self.pre_tokenize(self.normalize(part))
                    ]
            offsets.append(len(pieces))
        if self.piece_cache is None:
            return concat_lists(self._encode_pieces(pieces), offsets)
        dict_encoded = pa.array(pieces, pa.string()).dictionary_encode()
        return concat_lists(
            self.piece_cache.lookup(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        return pa.array(map(self._piece_ids, pieces), TOKEN_IDS_TYPE)

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.added:
            return [self.added[piece]]
        symbols = map(self.alphabet.get, [*piece[:-1], piece[-1] + self.suffix])
        return apply_merges(
            [symbol for symbol in symbols if symbol is not None], self.merges
        )


@functools.lru_cache(maxsize=1)
def load_codec(definition: str) -> BpeCodec:
    """Load the codec for a tokenizer. Reused Python workers keep the codec and its cache across tasks."""
    return BpeCodec(definition)


def _validate_tokenizer(definition: str) -> str:
    """Fail fast on the driver if the tokenizer uses unsupported features that would give incorrect results."""
    spec = json.loads(definition)
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] is None:
        unsupported.append("anything but BPE behind a pre-tokenizer")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Not supported in a tokenizer file: {', '.join(unsupported)}")
    return definition


@functools.cache
def _build_byte_alphabet() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_build_byte_alphabet().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)
