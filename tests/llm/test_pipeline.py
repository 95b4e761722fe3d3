"""The documents and the credential in these tests are synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwind.llm.tables import SCHEMAS
from ledgerwind.llm.vocabulary import read_tokenizer
from ledgerwind.values import create_dataframe
from tests.llm.corpus import generate_text, collect_records, with_conflicting_columns

ITEM = generate_text(100, 15)
COPIED = generate_text(101, 3000)
TEXTS = {
    "clean": generate_text(1, 80),
    "very long": generate_text(2, 50_000),
    "original": COPIED,
    "exact copy": COPIED,
    "near copy": f"{COPIED} lone",
    "leak": f"{generate_text(3, 50)} {ITEM.upper()} {generate_text(4, 50)}",
    "secret": f"{generate_text(5, 40)} password=madeup123 {generate_text(6, 40)}",
    "foreign": "совсем другой язык",
    "null": None,
    "empty": "",
}
NAMES = list(TEXTS)
ROWS = [
    (doc_id, text, "xx" if doc_id < 3 else None, None, None)
    for doc_id, text in enumerate(TEXTS.values())
]


def write_corpus(spark, output_dir, document_rows, benchmark_rows):
    for name, rows in (("documents", document_rows), ("benchmark", benchmark_rows)):
        create_dataframe(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    rows = [*ROWS, ROWS[0], (None, generate_text(7, 80), None, "web", 0)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, ITEM)])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        "language",
        "fingerprint",
        "token_ids",
    )
    *filtered, redacted, encoded = (
        collect_records(stage(spark, docs, corpus_dir))
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    )

    dropped_by_stage = [
        set(NAMES) - {NAMES[row["doc_id"]] for row in output[:-1]}
        for output in filtered
    ]
    assert dropped_by_stage == [
        {"foreign", "null", "empty"},
        {"exact copy", "near copy", "empty"},
        {"leak"},
    ]
    assert [len(output) for output in (*filtered, redacted, encoded)] == [
        9,
        8,
        11,
        12,
        12,
    ]
    assert all(
        list(output[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in (*filtered, redacted)
    )
    (changed_row,) = (row for row in redacted[:-1] if row["text"] not in TEXTS.values())
    assert changed_row[
        "text"
    ] == f"{generate_text(5, 40)} <REDACTED> {generate_text(6, 40)}" and changed_row[
        "n_chars"
    ] == len(
        changed_row["text"]
    )


def test_pipeline_tokenizes_filtered_and_redacted_documents(spark, tmp_path):
    result = collect_records(
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, ROWS, [(1, ITEM)])
        )
    )
    assert [NAMES[row["doc_id"]] for row in result] == [
        "clean",
        "very long",
        "original",
        "secret",
    ]
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    for row in result:
        text = TEXTS[NAMES[row["doc_id"]]].replace("password=madeup123", "<REDACTED>")
        assert (
            row["token_ids"]
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(spark, tmp_path, [], [])
        ).count()
        == 0
    )
