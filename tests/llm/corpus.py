"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerwind.values import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "x",
    "Ünï ÇODE 漢字 😀 e\u0301 a\u00a0b",
    "nul\0byte",
    "same text",
    "same text",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate a text of random pseudo-words. Texts with the same seed and vocabulary size share a prefix."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnst")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_texts_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns to test name collisions: ``names``, names operators use internally, and a dotted name."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "row", "key", "count", "_salt", "a.b")}
    )


def collect_records(df: DataFrame, order: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries, sorted by the ``order`` column with nulls last."""
    return df.toArrow().sort_by(order).to_pylist()


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer's JSON file."""
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))
