"""Filter documents by language, deduplicate, decontaminate, redact secrets and encode them as token ids.

    spark-submit corpus_pipeline.py --tables corpus/ --output encoded/

Each stage takes the Spark session, the previous stage's output and the directory of corpus tables. All but the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output, and texts
are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ledgerwind.llm.bpe import encode_documents
from ledgerwind.llm.decontamination import drop_contaminated
from ledgerwind.llm.language import filter_by_language, train_language_model
from ledgerwind.llm.secret_samples import generate_training_samples
from ledgerwind.llm.secret_scan import redact_secrets, train_secret_model
from ledgerwind.llm.simhash import drop_near_duplicates
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.session import build_session
from ledgerwind.workspace import stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified, by text and source, as one of the corpus's labelled languages.

    Texts that are null, empty or have no letters are dropped. ``lang`` and ``source`` may be null, and duplicate
    rows are preserved. If the corpus has no labelled text to train on, no rows are filtered out.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return (
        filter_by_language(docs, model, address="source") if model.languages else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the lowest ``doc_id`` (nulls last) in each cluster.

    Only one row is kept on a tie. Texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a 10-word n-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept and null texts stay null."""
    docs = docs.select(DOCUMENT_COLUMNS)
    redacted_df = redact_secrets(
        docs, train_secret_model(generate_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded_df = encode_documents(docs.select(DOCUMENT_COLUMNS))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
