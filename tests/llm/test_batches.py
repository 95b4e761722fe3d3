import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm.batches import iter_slices, rebatch_by_group
from ledgerwind.llm.samples import SampleLimits, collect_examples
from ledgerwind.llm.texts import build_byte_class_table, split_words
from ledgerwind.values import create_dataframe


def test_slices_cover_all_values_with_at_most_one_oversized_value_each():
    texts = pa.array(["ab", None, "c" * 50, "d" * 50, "", "e"] * 3)
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in iter_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert max(sum(len(text or "") for text in chunk) for chunk in chunks) < 60
    assert list(iter_slices(texts[:0])) == []


def test_rebatch_does_not_split_groups():
    keys = np.repeat(np.arange(6), [1, 7, 2, 2, 9, 1])
    batches = pa.table({"key": keys, "value": np.arange(len(keys))}).to_batches(3)
    matrices = list(rebatch_by_group(batches, 4))
    assert np.hstack(matrices)[1].tolist() == list(range(len(keys)))
    assert len(matrices) > 2 and all(
        prev[0, -1] < curr[0, 0] for prev, curr in zip(matrices, matrices[1:])
    )


@settings(deadline=None)
@given(st.lists(st.text("ab .!é", max_size=12).map(str.encode), max_size=5))
def test_split_words_matches_regex_and_hashes_consistently(texts):
    words = split_words(texts, build_byte_class_table(rb"[a-z\x80-\xff]", rb"[.!]"))
    strings = words.strings().to_pylist()
    actual = [
        strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [re.findall(rb"[a-z\x80-\xff]+|[.!]+", text) for text in texts]
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = (
        [(f"text {i:03}", i % 2) for i in range(200)]
        + [("hot copy", 1)] * 100
        + [("x" * 999, 0)]
    )
    examples_df = create_dataframe(spark, rows, "text string, label int")
    sample = collect_examples(
        examples_df, "text", "label", SampleLimits(rows=30, text_bytes=500)
    )
    assert len(sample.texts) == len(set(sample.texts)) == 30
    byte_limited_sample = collect_examples(
        examples_df.repartition(5),
        "text",
        "label",
        SampleLimits(rows=30, text_bytes=85),
    )
    assert byte_limited_sample.texts == sample.texts[:10]
