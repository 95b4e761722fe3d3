"""Bulk reads, updates and deletes over the documents from insert requests."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, when

from ledgerwind.operators.documents import (
    delete_first_match,
    flatten_documents,
    match_any_path,
    parse_extended_documents,
    update_first_match,
)
from ledgerwind.operators.joins import anti_join
from ledgerwind.sources.csv import write_csv
from ledgerwind.sources.tables import write_table
from ledgerwind.workspace import materialize

log = logging.getLogger(__name__)

INSERT = "insert"
SET_STATUS = "set_status"
DELETE_ONE = "delete_one"
DELETE_BY_ID = "delete_by_id"
READ = "read"
STATUS_PATH = "appointment.status"

# Fields of the nested document schema, followed by those of the flat schema. Other payloads use a subset.
FIELD_TYPES = {
    "_id": "string",
    "record_id": "bigint",
    "entity_type": "string",
    "patient": "struct<patient_id bigint, name string, dob string, contact string, condition string>",
    "doctor": "struct<doctor_name string, role string, department string>",
    "appointment": "struct<date string, status string, reason string>",
    "medical_record": "struct<type string, content string>",
    "patient_id": "bigint",
    "doctor_name": "string",
    "date": "string",
    "reason": "string",
    "status": "string",
    "manual_id": "bigint",
}


def parse_requests(
    requests: DataFrame, fields: Sequence[str] = tuple(FIELD_TYPES)
) -> DataFrame:
    """Parse each payload once into ``content``, keeping its raw text in ``unreadable`` if it is not a JSON object."""
    schema = ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
    parsed = parse_extended_documents(requests, "payload", schema, "content")
    malformed_payload = when(col("content").isNull(), col("payload"))
    return materialize(
        parsed.select(
            "request_id",
            "request_type",
            "content",
            malformed_payload.alias("unreadable"),
        )
    )


def is_request_type(*request_types: str) -> Column:
    """Return a predicate matching requests of any of the given types."""
    return col("request_type").isin(*request_types)


def is_appointment() -> Column:
    """Return a predicate matching appointments, the only documents eligible for status updates."""
    return col("entity_type") == "appointment"


def select_parsed_requests(parsed: DataFrame, request_type: str) -> DataFrame:
    """Select ``request_id`` and the payload fields of successfully parsed requests of the given type."""
    return parsed.filter(
        is_request_type(request_type) & col("content").isNotNull()
    ).select("request_id", "content.*")


def get_inserted_documents(parsed: DataFrame) -> DataFrame:
    """Return all inserted documents, including duplicates, with the insert request ID as ``doc_id``."""
    return select_parsed_requests(parsed, INSERT).withColumnRenamed(
        "request_id", "doc_id"
    )


def export_flattened_documents(requests: DataFrame, target: str) -> DataFrame:
    """Write all inserted documents as CSV with one dot-separated column per leaf field, and return the documents."""
    documents = get_inserted_documents(
        parse_requests(requests.filter(is_request_type(INSERT)))
    )
    write_csv(flatten_documents(documents), target)
    return documents


def get_patient_records(requests: DataFrame) -> DataFrame:
    """Return inserted documents whose nested or top-level patient ID matches a read request."""
    parsed = parse_requests(
        requests.filter(is_request_type(INSERT, READ)),
        ["_id", "entity_type", "patient", "patient_id"],
    )
    paths = {"nested": "patient.patient_id", "top": "patient_id"}
    matches = match_any_path(
        get_inserted_documents(parsed),
        select_parsed_requests(parsed, READ),
        "patient_id",
        paths,
    )
    matched_on = when(array_size("matched_paths") > 1, "both").otherwise(
        get("matched_paths", 0)
    )
    return matches.select(
        col("matched_value").alias("patient_id"),
        "doc_id",
        matched_on.alias("matched_on"),
        "entity_type",
        col("_id").alias("object_id"),
    )


def update_statuses(requests: DataFrame, target: str) -> DataFrame:
    """Apply all status updates after all inserts, each to the first appointment with a matching ``manual_id``.

    The collection is written to ``target`` and returned, with ``updated`` flagging the matched documents.
    """
    parsed = parse_requests(requests.filter(is_request_type(INSERT, SET_STATUS)))
    updated = update_first_match(
        get_inserted_documents(parsed),
        select_parsed_requests(parsed, SET_STATUS).withColumnRenamed("status", "value"),
        key="manual_id",
        doc_id="doc_id",
        order="request_id",
        path=STATUS_PATH,
        eligible=is_appointment(),
    )
    return write_table(updated, target)


def delete_documents(requests: DataFrame, target: str) -> DataFrame:
    """Apply all deletes after all inserts: first by object ID, then one document per ``delete_one``.

    The remaining documents are written to ``target`` and returned.
    """
    parsed = parse_requests(
        requests.filter(is_request_type(INSERT, DELETE_ONE, DELETE_BY_ID))
    )
    documents = get_inserted_documents(parsed)
    ids = materialize(documents.select("doc_id", "_id", "manual_id"))
    after_id_deletes = materialize(
        anti_join(ids, select_parsed_requests(parsed, DELETE_BY_ID), ["_id"])
    )
    remaining = delete_first_match(
        after_id_deletes,
        select_parsed_requests(parsed, DELETE_ONE),
        key="manual_id",
        doc_id="doc_id",
    )
    result = write_table(documents.join(remaining, "doc_id", "left_semi"), target)
    log.info("Deleted %d documents", ids.count() - result.count())
    return result
