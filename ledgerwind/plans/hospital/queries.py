"""Hospital jobs that run against a directory of source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, json_object_keys

from ledgerwind.operators.documents import explode_document_leaves, flatten_documents
from ledgerwind.plans.hospital import archive, collection, replay
from ledgerwind.sources.catalog import read_table, table_path
from ledgerwind.workspace import new_folder

_REQUESTS_TABLE = "hospital_requests"


def hospital_requests_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Return the collection after replaying all inserts, status updates and deletes in request order."""
    documents = replay.rebuild_collection(
        spark, table_path(tables, _REQUESTS_TABLE), new_folder(spark, "hospital")
    )
    patient_id = coalesce("patient_patient_id", "patient_id").alias("patient_id")
    appointment_cols = ("appointment_date", "appointment_status")
    return _flatten_and_select(
        documents,
        "doc_id",
        "object_id",
        "entity_type",
        "manual_id",
        patient_id,
        "status",
        *appointment_cols
    )


def hospital_request_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the requests of each type that matched and modified a document when replayed in order."""
    return replay.audit_requests(read_table(spark, tables, _REQUESTS_TABLE))


def hospital_documents_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Export the inserted documents as CSV and return one flattened row per document."""
    return _flatten_and_select(
        collection.export_flattened_documents(
            read_table(spark, tables, _REQUESTS_TABLE), new_folder(spark, "hospital")
        ),
        "*",
    )


def hospital_documents_append(spark: SparkSession, tables: str) -> DataFrame:
    """Archive documents with a ``patient`` field, then all other documents, and return one row per leaf field."""
    target = new_folder(spark, "hospital")
    requests = read_table(spark, tables, _REQUESTS_TABLE)
    has_patient = array_contains(json_object_keys("payload"), "patient").eqNullSafe(
        True
    )
    for batch_filter in (has_patient, ~has_patient):
        archive.append_inserts(requests.filter(batch_filter), target)
    return explode_document_leaves(
        archive.archive_table(spark, target).read(), "doc_id", "document"
    )


def hospital_patient_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return each requested patient's documents, matching on the nested or top-level patient ID."""
    return collection.get_patient_records(read_table(spark, tables, _REQUESTS_TABLE))


def hospital_status_update(spark: SparkSession, tables: str) -> DataFrame:
    """Return all inserted documents after applying each status update to its first matching appointment."""
    documents = collection.update_statuses(
        read_table(spark, tables, _REQUESTS_TABLE), new_folder(spark, "hospital")
    )
    appointment_cols = ("appointment_status", "appointment_date", "appointment_reason")
    return _flatten_and_select(
        documents, "doc_id", "manual_id", "updated", *appointment_cols, "status"
    )


def hospital_delete_first_match(spark: SparkSession, tables: str) -> DataFrame:
    """Return the inserted documents that remain after deletes by object ID and by non-unique ``manual_id``."""
    documents = collection.delete_documents(
        read_table(spark, tables, _REQUESTS_TABLE), new_folder(spark, "hospital")
    )
    return _flatten_and_select(
        documents, "doc_id", "object_id", "manual_id", "entity_type"
    )


def _flatten_and_select(documents: DataFrame, *columns: Column | str) -> DataFrame:
    return flatten_documents(
        documents.withColumnRenamed("_id", "object_id"), separator="_"
    ).select(*columns)
