"""Reports over a directory of corpus tables. Each applies one operator to full tables with standard settings."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerwind.llm.batches import map_slices
from ledgerwind.llm.bpe import encode_documents
from ledgerwind.llm.decontamination import find_contamination
from ledgerwind.llm.html_text import extract_text
from ledgerwind.llm.language import identify_language, train_language_model
from ledgerwind.llm.quality import score_quality, train_quality_model
from ledgerwind.llm.samples import held_out, sample_labelled_texts
from ledgerwind.llm.secret_samples import generate_training_samples
from ledgerwind.llm.secret_scan import (
    RULE_BASED_KINDS,
    scan_secrets,
    train_secret_model,
)
from ledgerwind.llm.simhash import find_near_duplicate_groups
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.llm.token_files import read_token_files, write_token_files
from ledgerwind.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerwind.workspace import new_folder

QUALITY_THRESHOLD = 0.3
TOXIC_GRADES = 3


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination_df = find_contamination(
        _read_documents(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's expected severity, from 0 (harmless) to 3. Training excludes held-out labels."""
    model = train_toxicity_model(
        _read_training_texts(spark, tables_dir, "toxic"), split_flags_into=TOXIC_GRADES
    )
    scored_df = score_toxicity(_read_documents(spark, tables_dir), model).withColumn(
        "held_out", held_out("doc_id")
    )
    return scored_df.select(
        "doc_id", "toxic", "severity", "grade", "toxic_probability", "held_out"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's quality score and whether it meets the threshold. Training excludes held-out labels."""
    model = train_quality_model(_read_training_texts(spark, tables_dir, "quality"))
    return score_quality(_read_documents(spark, tables_dir), model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = _read_documents(spark, tables_dir)
    return scan_secrets(
        documents, train_secret_model(generate_training_samples(documents))
    ).select(
        "doc_id",
        *[
            _array_size(filter_spans_by_kind(kind)).alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        _sha256(format_spans(filter_spans_by_kind(*RULE_BASED_KINDS))).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the lowest id among its near duplicates."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, tables_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has either a ``page_id`` or a ``doc_id``.

    Pages provide all four signals. Documents have no declared language, and their source is used as the host. The
    text model is trained on the documents that are not held out.
    """
    documents = read_corpus_table(spark, tables_dir, "documents")
    model = train_language_model(documents.filter(~held_out("doc_id")))
    pages = extract_text(read_corpus_table(spark, tables_dir, "pages"))
    combined_df = documents.select(
        "doc_id", "text", col("source").alias("url")
    ).unionByName(
        pages.select("page_id", "text", "url", "declared_language"),
        allowMissingColumns=True,
    )
    return identify_language(
        combined_df,
        model,
        address="url",
        declared="declared_language",
        keep=["doc_id", "page_id"],
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""

    def compute_checksums(token_lists: pa.ListArray) -> pa.Array:
        token_ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = token_lists.offsets.to_numpy()
        return pa.array(
            [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.int64(),
        )

    path = new_folder(spark, "token-files")
    write_token_files(_read_documents(spark, tables_dir), path)
    checksum = map_slices(compute_checksums, "token_ids", "bigint")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the title, declared language and visible text of each page."""
    extracted_df = extract_text(read_corpus_table(spark, tables_dir, "pages"))
    return extracted_df.select("page_id", "url", "title", "declared_language", "text")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(_read_documents(spark, tables_dir), decode=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")


def _read_training_texts(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~held_out("doc_id"))
    return sample_labelled_texts(_read_documents(spark, tables_dir), labels, label)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
