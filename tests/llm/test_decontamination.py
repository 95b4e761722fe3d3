import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm import queries, sql
from ledgerwind.llm.decontamination import (
    BenchmarkSearch,
    WuManber,
    drop_contaminated,
    find_contamination,
)
from ledgerwind.values import create_dataframe
from ledgerwind.workspace import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows

ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (9, ITEM),
    (10, f"zero {ITEM}"),
    (10, "Short ÉCLAIR!"),
    (None, "nameless item"),
    (3, None),
    (4, "..."),
]


def brute_force_matches(text, items, window):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        pattern = tokenize(item)
        size = min(window, len(pattern))
        ngrams = {
            tuple(pattern[start : start + size])
            for start in range(len(pattern) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
    }


def make_benchmark_df(spark, items=ITEMS):
    return create_dataframe(spark, items, "item_id bigint, text string").coalesce(1)


TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "A", "b", "é", "c.", "_"]), max_size=30).map(
        " ".join
    ),
    max_size=6,
)


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS, st.integers(1, 7))
def test_search_matches_brute_force(texts, items, window):
    search = BenchmarkSearch(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], window
    )
    actual = search.search([text.encode() for text in texts]).to_pylist()
    assert actual == [
        brute_force_matches(text, list(enumerate(items)), window) for text in texts
    ]


def test_shift_table_skips_most_positions_without_missing_matches(monkeypatch):
    symbols = np.random.default_rng(0).integers(0, 1000, 50_000, np.uint32)
    expected_starts = np.arange(0, len(symbols) - 10, 251)
    search = WuManber(symbols[expected_starts[:, None] + np.arange(10)])
    hash_counts, original_hash = [], search._hash
    monkeypatch.setattr(
        search,
        "_hash",
        lambda text, positions: hash_counts.append(len(positions))
        or original_hash(text, positions),
    )
    assert (
        sorted(start for starts, _ in search.find(symbols) for start in starts)
        == expected_starts.tolist()
    )
    assert sum(hash_counts) < len(symbols) / 6


@pytest.mark.parametrize(
    "max_table_bytes", [1 << 20, 80], ids=["one table", "several tables"]
)
def test_find_contamination_handles_edge_cases_and_long_texts(spark, max_table_bytes):
    long_text = f"{generate_text(1, 150_000)} {ITEM.upper()}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "short, Éclair: a nameless item",
        "short éclair",
        ITEM[:44],
        ITEM[45:],
        ITEM[:48],
    ]
    documents = with_conflicting_columns(
        make_texts_df(spark, texts), "n_words", "item_ids"
    )
    actual = collect_records(
        find_contamination(
            documents, make_benchmark_df(spark), max_table_bytes=max_table_bytes
        )
    )
    expected = [brute_force_matches(text, ITEMS, 10) for text in texts]
    assert [{name: row[name] for name in expected[0]} for row in actual] == expected
    assert [len(row["hit_words"]) for row in actual[-6:]] == [12, 4, 0, 0, 0, 10]
    assert actual[-1]["item_ids"] == ["10", "9"] and actual[-1]["a.b"] == "mine"


@pytest.mark.parametrize(
    "max_table_bytes", [1 << 20, 80], ids=["one table", "several tables"]
)
def test_drop_contaminated_preserves_clean_rows(spark, max_table_bytes):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, ITEM),
        (None, None),
        (None, "a nameless item"),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows), "hit_words")
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [rows[0], rows[1], rows[3]]), "hit_words"
    )
    assert collect_rows(
        drop_contaminated(
            documents, make_benchmark_df(spark), max_table_bytes=max_table_bytes
        )
    ) == collect_rows(expected_df)
    assert drop_contaminated(documents, make_benchmark_df(spark, [])).count() == 5
    assert (
        drop_contaminated(
            documents.limit(0),
            make_benchmark_df(spark),
            max_table_bytes=max_table_bytes,
        ).count()
        == 0
    )


def test_chunked_benchmark_stores_deduplicated_matches_without_text(
    spark, as_if_large, monkeypatch
):
    stored_tables = []

    def spy_stored(df, label):
        stored_tables.append(stored(df, label))
        return stored_tables[-1]

    monkeypatch.setattr("ledgerwind.llm.decontamination.stored", spy_stored)
    texts = [
        *[generate_text(seed, 30) for seed in range(100)],
        *[f"{ITEM} short Éclair"] * 100,
    ]
    actual = collect_records(
        find_contamination(
            make_texts_df(spark, texts), make_benchmark_df(spark), max_table_bytes=80
        )
    )
    assert actual == [
        {"doc_id": n, "text": text, **brute_force_matches(text, ITEMS, 10)}
        for n, text in enumerate(texts)
    ]
    assert stored_tables and all(
        table.count() == 1 and "text" not in table.columns for table in stored_tables
    )


def test_report_matches_sql(spark, sample_tables):
    report = queries.benchmark_contamination(spark, sample_tables)
    assert_matches_sql(report, sql.CONTAMINATION_PER_DOCUMENT, sample_tables)
