import hashlib
import itertools
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwind.llm import queries
from ledgerwind.llm.bpe import BpeCodec, apply_merges, decode_tokens, encode_documents
from ledgerwind.llm.token_files import load_encoder
from ledgerwind.llm.vocabulary import TOKEN_IDS_TYPE, TokenIdCache, read_tokenizer
from ledgerwind.values import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    make_texts_df,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    "it",
    "J",
    "\u030c",
    "\u0301",
    "İ",
    "ΟΔΟΣ",
]
EDGE_CASE_FRAGMENTS += [
    "ß",
    "K",
    "ǅ",
    "½",
    "12",
    "한",
    "\u1112\u1161",
    "😀",
    "\u0338",
    "</w>",
    "aaaa",
    "Word",
    "\0",
    "\ufeff",
]
EDGE_CASE_FRAGMENTS += [*" \n\x0b\x1c\x85\u00a0\u2000\u200b", *""".,;!?)"'=-"""]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def tokenizers(request):
    tokenizer_json = read_tokenizer(tokenizer_file(request.param))
    return (
        Tokenizer.from_str(tokenizer_json),
        BpeCodec(tokenizer_json),
        load_encoder(tokenizer_json),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.randoms())
def test_apply_merges_matches_naive_implementation(symbols, rng):
    pairs = rng.sample(list(itertools.product(range(7), repeat=2)), 25)
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(expected))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert apply_merges(symbols, merges) == expected


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(tokenizers, texts):
    reference, codec, cached_encoder = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode([text.encode() for text in texts])
    assert (
        ids.to_pylist()
        == cached_encoder([text.encode() for text in texts]).to_pylist()
        == expected
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_full_cache_evicts_least_recently_used_words():
    misses = []
    cache = TokenIdCache(
        lambda words: misses.extend(words)
        or pa.array([[int(word)] for word in words], TOKEN_IDS_TYPE),
        200,
    )
    for i in range(1, 60):
        assert cache.lookup(pa.array([str(i), "0"])).to_pylist() == [[i], [0]]
    assert cache.lookup(pa.array(["1"])).to_pylist() == [[1]]
    assert (misses.count("0"), misses.count("1")) == (
        1,
        2,
    ) and cache.strings.nbytes + cache.ids.nbytes <= 200


def test_byte_level_bpe_round_trips_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "ab" * 50_000]
    documents_df = with_conflicting_columns(
        make_texts_df(spark, texts), "token_ids", "decoded"
    )
    encoded_df = encode_documents(
        documents_df, tokenizer_file("byte_bpe_50k"), decode=True
    )
    assert [
        row["decoded"] for row in collect_records(encoded_df.drop("token_ids"))
    ] == [text or "" for text in texts]
    assert encode_documents(documents_df.limit(0)).count() == 0


def test_decode_skips_invalid_token_ids(spark):
    rows = list(enumerate([[0, None, -1, 10**6, 1], None, [], [49407]]))
    df = create_dataframe(spark, rows, "doc_id int, ids array<bigint>").coalesce(1)
    decoded = collect_records(df.withColumn("text", decode_tokens("ids")))
    assert [row["text"] for row in decoded] == ['! "', "", "", "<|endoftext|>"]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(read_tokenizer())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode_documents(make_texts_df(spark, ["a"]), str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_tokenizer(spark, tmp_path):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [*EDGE_CASE_TEXTS, " ".join(EDGE_CASE_FRAGMENTS), generate_text(1, 500)]
    reference = Tokenizer.from_str(read_tokenizer())
    make_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(queries.bpe_round_trip(spark, str(tmp_path))) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in enumerate(
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        )
    ]
