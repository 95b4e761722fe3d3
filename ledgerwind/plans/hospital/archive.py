"""Schemaless document archive. Documents are stored as VARIANT values to preserve their full structure."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_parse_json, when

from ledgerwind.operators.documents import parse_documents
from ledgerwind.plans.hospital.collection import INSERT, is_request_type
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.tables import AppendTable
from ledgerwind.workspace import materialize

log = logging.getLogger(__name__)


def archive_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the archive table, where ``doc_id`` is the ID of the document's insert request."""
    return AppendTable(spark, f"{target}/documents", "doc_id bigint, document variant")


def append_inserts(requests: DataFrame, target: str) -> int:
    """Append the documents from insert requests, including duplicates, and return the number appended.

    Inserts whose payload is not a JSON object are quarantined in ``unreadable`` under ``target``.
    """
    spark = requests.sparkSession
    # The parser requires at least one field, so pass a placeholder schema.
    inserts = parse_documents(
        requests.filter(is_request_type(INSERT)), "payload", "unused boolean", "object"
    )
    is_object = col("object").isNotNull()
    parsed = materialize(
        inserts.withColumn("document", when(is_object, try_parse_json("payload")))
    )

    quarantine_table = AppendTable(
        spark, f"{target}/unreadable", SCHEMAS["hospital_requests"]
    )
    quarantine_table.append(parsed.filter(col("document").isNull()))
    documents = parsed.filter(col("document").isNotNull()).withColumnRenamed(
        "request_id", "doc_id"
    )
    archive_table(spark, target).append(documents)
    inserted_count = documents.count()
    log.info("Inserted %d documents", inserted_count)
    return inserted_count


def archive_documents(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Archive the inserts from the Parquet requests at ``source`` to ``target`` and return the full archive."""
    append_inserts(
        spark.read.schema(SCHEMAS["hospital_requests"]).parquet(source), target
    )
    return archive_table(spark, target).read()
