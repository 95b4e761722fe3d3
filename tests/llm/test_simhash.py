import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwind.llm import components, queries
from ledgerwind.llm.components import EDGE_SCHEMA, connected_components
from ledgerwind.llm.simhash import (
    SimHashSettings,
    _split_crowded,
    drop_near_duplicates,
    embed_fingerprint,
    build_grid_masks,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
)
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.operators import joins
from ledgerwind.values import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(labels, fingerprints, max_distance=4):
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(fingerprints), 2)
        if bits(a ^ b) <= max_distance
    ]
    labels = list(labels)
    while unmerged_edges := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in unmerged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def bits(value):
    return (value % 2**64).bit_count()


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.fixture(params=["one task", "many tasks"])
def any_size(request):
    if request.param == "many tasks":
        request.getfixturevalue("as_if_large")


def test_simhash_handles_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\x0bC\x1fd É",
        "five words tie two shingles",
        generate_text(1, 70_000),
    ]
    actual = collect_records(
        make_texts_df(spark, texts).withColumn("print", simhash("text"))
    )
    assert [row["print"] % 2**64 for row in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("width", [2, 4, 8, 32])
def test_embedding_hamming_distance_equals_manhattan_distance_of_bit_counts(
    spark, width
):
    rng = random.Random(width)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    df = create_dataframe(
        spark, list(enumerate(map(signed, fingerprints))), "doc_id int, print bigint"
    )
    embeddings = [
        row["point"]
        for row in collect_records(
            df.withColumn("point", embed_fingerprint(col("print"), width))
        )
    ]
    counts = np.array(
        [
            [bits((value >> offset) % 2**width) for offset in range(0, 64, width)]
            for value in fingerprints
        ]
    )
    for i, j in itertools.combinations(range(len(fingerprints)), 2):
        assert (
            bits(embeddings[i] ^ embeddings[j])
            == np.abs(counts[i] - counts[j]).sum()
            <= bits(fingerprints[i] ^ fingerprints[j])
        )


@pytest.mark.parametrize(
    "count, grids", [(0, 15), (10**6, 15), (10**8, 35), (10**10, 210)]
)
def test_any_four_bit_difference_is_masked_out_by_some_grid(count, grids):
    masks = build_grid_masks(count, SimHashSettings())
    rng = random.Random(0)
    assert len(masks) == grids
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_distance=3, segment_bits=8, max_cell_rows=40),
    ],
    ids=["usual", "crowded cells"],
)
def test_near_duplicate_components_match_brute_force(spark, settings):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randrange(5)) for _ in range(200)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.choice([3, 4, 4, 5]))
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    df = create_dataframe(
        spark, [[value] for value in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        collect_rows(connected_components(find_near_duplicate_edges(df, settings)))
    )
    assert [
        roots.get(value, value) for value in fingerprints
    ] == reference_connected_components(
        fingerprints, fingerprints, settings.max_distance
    )


@pytest.mark.usefixtures("as_if_large")
def test_sampling_detects_skewed_cells_and_splitting_preserves_connectivity(
    spark, monkeypatch
):
    rng, max_cell_sizes = random.Random(1), []
    fingerprints = sorted({flip_random_bits(rng, 0, 2) >> 1 for _ in range(3000)})

    def spy_split_crowded(cells, *args):
        split_cells = _split_crowded(cells, *args)
        max_cell_sizes.extend(
            cells_df.groupBy("cell").count().agg(F.max("count")).first()[0]
            for cells_df in (cells, split_cells)
        )
        return split_cells

    monkeypatch.setattr("ledgerwind.llm.simhash._split_crowded", spy_split_crowded)
    df = create_dataframe(
        spark, [[value] for value in fingerprints], "fingerprint bigint"
    )
    groups = connected_components(
        find_near_duplicate_edges(df, SimHashSettings(max_cell_rows=384))
    )
    assert collect_rows(groups) == [
        (value, fingerprints[0]) for value in fingerprints[1:]
    ]
    assert max_cell_sizes[0] > 2 * 384 and max_cell_sizes[1] < 1.25 * 384


@pytest.mark.usefixtures("as_if_large")
def test_merges_components_when_tasks_assign_node_different_roots(spark):
    edges = create_dataframe(spark, [(5, 1), (7, 5), (7, 2)], EDGE_SCHEMA)
    assert collect_rows(components._contract(edges)) == [(5, 1), (5, 2), (7, 2)]
    assert collect_rows(connected_components(edges)) == [(2, 1), (5, 1), (7, 1)]


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_node_when_tasks_assign_same_root(spark):
    edges = create_dataframe(spark, [(5, 1), (7, 5), (7, 1)], EDGE_SCHEMA)
    assert collect_rows(components._contract(edges)) == [(5, 1), (5, 1), (7, 1)]
    assert collect_rows(connected_components(edges)) == [(5, 1), (7, 1)]


@pytest.mark.usefixtures("any_size")
def test_chain_and_star_graphs_converge_in_few_iterations(spark, monkeypatch):
    chain = random.Random(0).sample(range(400), 400)
    edges = [sorted(pair, reverse=True) for pair in itertools.pairwise(chain)] + [
        [n, 1000] for n in range(1001, 1200)
    ]
    calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components, "_contract", lambda df: calls.append(1) or original_contract(df)
    )
    actual = collect_rows(
        connected_components(create_dataframe(spark, edges, EDGE_SCHEMA))
    )
    assert actual == [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    assert len(calls) <= 12


@pytest.mark.parametrize("broadcast_rows", [1000, -1], ids=["broadcast", "shuffled"])
def test_deduplication_handles_ties_nulls_and_duplicate_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        (7, text),
        (5, f"{text} more"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (9, None),
        (8, " "),
        (None, unique_text),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "group", "text_hash"
    )
    actual = collect_rows(find_near_duplicate_groups(documents).drop("fingerprint"))
    assert actual == [
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_rows(deduplicated.select("doc_id", "text")) == [
        *sorted([rows[1], rows[3]]),
        (8, " "),
        (None, unique_text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_tables):
    documents = collect_records(read_corpus_table(spark, sample_tables, "documents"))
    ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    expected = list(
        zip(
            ids,
            [f"{value:016x}" for value in fingerprints],
            reference_connected_components(ids, fingerprints),
        )
    )
    assert collect_rows(queries.simhash_groups(spark, sample_tables)) == expected
