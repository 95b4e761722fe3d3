import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm.syncmers import (
    ANCHOR_DTYPE,
    Syncmers,
    add_fingerprints,
    compute_fingerprint,
    fingerprint_similarity,
    find_shared_passages,
)
from ledgerwind.llm.texts import decode_code_points
from ledgerwind.values import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)


def extract_anchors(texts, syncmers=Syncmers()):
    packed = syncmers.fingerprints([text.encode() for text in texts]).to_pylist()
    unpacked = [np.frombuffer(value, ANCHOR_DTYPE) for value in packed]
    return [
        dict(zip(anchors["gap"].cumsum().tolist(), anchors["hash"].tolist()))
        for anchors in unpacked
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abé😀", max_size=40), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_anchors_are_closed_syncmers(texts, s, k_minus_s):
    syncmers = Syncmers(s + k_minus_s, s)

    def is_closed(kmer):
        hashes = syncmers.inner_hashes(decode_code_points([kmer.encode()])[0])
        return hashes.min() in (hashes[0], hashes[-1])

    for text, anchors in zip(texts, extract_anchors(texts, syncmers)):
        expected = [
            start
            for start in range(len(text) - syncmers.k + 1)
            if is_closed(text[start : start + syncmers.k])
        ]
        assert list(anchors) == (expected or [0])
        assert expected or len(text) < 2 * syncmers.k - s - 1


def test_anchors_are_context_independent():
    text = generate_text(1, 300)
    standalone, embedded = extract_anchors([text, f"😀 lead {text} tail"])
    assert {
        start + 7: value for start, value in standalone.items()
    }.items() <= embedded.items()
    assert len(standalone) == pytest.approx(len(text) * 2 / 19, rel=0.2)


def test_similarity_and_shared_passages(spark):
    text_a = generate_text(1, 400)[:1500]
    text_b = generate_text(2, 400)[:1500]
    text_c = generate_text(3, 400)[:700]
    long_text = "ab" * 500_000
    pairs = [
        (text_a, text_a),
        (text_a, text_b),
        (text_a, text_a[:1000] + text_b[:500]),
        (text_a + text_b, text_c + text_a),
    ]
    pairs += [
        (None, ""),
        ("short", "short"),
        ("short", "shore"),
        (long_text, long_text[:500_000]),
        ("short", "plain"),
    ]
    df = create_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    fingerprints = df.coalesce(1).select(
        "doc_id",
        compute_fingerprint("a").alias("a"),
        compute_fingerprint("b").alias("b"),
    )
    actual = collect_records(
        fingerprints.select(
            "doc_id",
            fingerprint_similarity("a", "b").alias("near"),
            find_shared_passages("a", "b").alias("at"),
        )
    )
    assert [row["near"] for row in actual] == pytest.approx(
        [1, 0, 2 / 3, 15 / 26, 1, 1, 3 / 4, 2 / 3, 0], abs=0.05
    )
    (passage,) = actual[3]["at"]
    assert (
        passage["right_start"] - passage["left_start"] == 700
        and 1500 - 36 <= passage["length"] <= 1500
    )
    assert actual[1]["at"] == []


def compare_pairs(spark, pairs):
    df = create_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    fingerprints = df.coalesce(1).select(
        "doc_id",
        compute_fingerprint("a").alias("a"),
        compute_fingerprint("b").alias("b"),
    )
    return collect_records(
        fingerprints.select(
            "doc_id",
            fingerprint_similarity("a", "b").alias("near"),
            find_shared_passages("a", "b").alias("at"),
        )
    )


def test_short_texts_are_more_similar_to_edited_copy_than_unrelated_text(spark):
    text = generate_text(1, 100)
    unrelated_text = "".join(map(chr, range(0x4E00, 0x4E80)))
    lengths = range(3, 120)
    edited_results = compare_pairs(
        spark,
        [(text[:n], text[: n - n // 3] + unrelated_text[: n // 3]) for n in lengths],
    )
    assert [
        n for n, row in zip(lengths, edited_results) if not 0 < row["near"] < 1
    ] == []
    for n, row in zip(lengths, edited_results):
        (passage,) = row["at"]
        assert (
            passage["left_start"]
            == passage["right_start"]
            <= n - n // 3 - passage["length"]
        )
    assert {
        row["near"]
        for row in compare_pairs(
            spark, [(text[:n], unrelated_text[:n]) for n in lengths]
        )
    } == {0}


def test_similarity_stays_high_when_scale_counts_differ(spark):
    text = generate_text(1, 100)
    pairs = [(text[:n], text[: n + 1]) for n in (7, 17, 19, 39, 81)]
    assert all(
        row["near"] > 0.6
        for row in compare_pairs(spark, pairs + [pair[::-1] for pair in pairs])
    )


@given(st.integers(1, 300), st.integers(1, 255))
def test_smallest_scale_is_always_bigrams(s, k_minus_s):
    assert Syncmers(s + k_minus_s, s).scales()[-1] == Syncmers(2, 1)


def test_null_fingerprints_have_zero_similarity(spark):
    df = create_dataframe(
        spark, [(1, None, None), (2, bytes(5), None)], "doc_id int, a binary, b binary"
    ).coalesce(1)
    assert [
        row["near"]
        for row in collect_records(
            df.withColumn("near", fingerprint_similarity("a", "b"))
        )
    ] == [0.0, 0.0]


def test_add_fingerprints_handles_edge_cases(spark):
    documents = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS), "fingerprint"
    )
    fingerprints = [
        row["fingerprint"] for row in collect_records(add_fingerprints(documents))
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[-1] == fingerprints[-2]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert add_fingerprints(documents.limit(0)).count() == 0


def test_rejects_invalid_syncmer_lengths():
    with pytest.raises(ValueError, match="exceed"):
        Syncmers(k=6, s=6)
