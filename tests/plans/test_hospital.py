"""Test request replay against a sequential reference and check hospital job outputs. Patient data is synthetic."""

import json
import logging
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerwind.plans.hospital import collection, queries, replay
from ledgerwind.sources.csv import read_csv_strings
from tests.support import collect_rows, make_source_df, write_source


def field(value, path, expected_type):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is int and isinstance(value, dict):
        digits = value.get("$numberInt", value.get("$numberLong"))
        return (
            int(digits)
            if isinstance(digits, str) and digits.lstrip("-").isdigit()
            else None
        )
    return value if type(value) is expected_type else None


def parse_payload(text):
    try:
        payload = json.loads(text or "")
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    nested_patient_id = field(payload, "patient.patient_id", int)
    return {
        "object_id": field(payload, "_id.$oid", str),
        "entity_type": field(payload, "entity_type", str),
        "manual_id": field(payload, "manual_id", int),
        "patient_id": (
            field(payload, "patient_id", int)
            if nested_patient_id is None
            else nested_patient_id
        ),
        "status": field(payload, "status", str),
        "appointment_date": field(payload, "appointment.date", str),
        "appointment_status": field(payload, "appointment.status", str),
    }


def replay_sequentially(tables_dir):
    """Apply requests in order to an in-memory dict and return the remaining documents and audit counts."""
    docs_by_id, audit = {}, defaultdict(Counter)
    for request in (
        pq.read_table(Path(tables_dir, "hospital_requests.parquet"))
        .sort_by("request_id")
        .to_pylist()
    ):
        request_type, payload = request["request_type"], parse_payload(
            request["payload"]
        )
        if request_type not in ("insert", "set_status", "delete_one", "delete_by_id"):
            continue
        audit[request_type].update(requests=1, unreadable=int(payload is None))
        if payload is None:
            continue
        key = "object_id" if request_type == "delete_by_id" else "manual_id"
        matched_ids = [
            doc_id
            for doc_id, doc in docs_by_id.items()
            if payload[key] is not None and doc[key] == payload[key]
        ]
        appointments = [
            docs_by_id[doc_id]
            for doc_id in matched_ids
            if docs_by_id[doc_id]["entity_type"] == "appointment"
        ]
        if request_type == "insert":
            docs_by_id[request["request_id"]] = payload
            audit[request_type].update(modified=1)
        elif request_type == "set_status" and appointments:
            audit[request_type].update(
                matched=1,
                modified=int(
                    appointments[0]["appointment_status"] != payload["status"]
                ),
            )
            appointments[0]["appointment_status"] = payload["status"]
        elif request_type != "set_status" and matched_ids:
            audit[request_type].update(matched=1, modified=1)
            for doc_id in (
                matched_ids if request_type == "delete_by_id" else matched_ids[:1]
            ):
                del docs_by_id[doc_id]
    documents = [(doc_id, *doc.values()) for doc_id, doc in docs_by_id.items()]
    audit_rows = [
        (request_type, n["requests"], n["unreadable"], n["matched"], n["modified"])
        for request_type, n in audit.items()
    ]
    return documents, sorted(audit_rows)


@pytest.mark.parametrize("split", [False, True])
def test_replay_matches_sequential_reference(spark, tables, request, split):
    if split:
        request.getfixturevalue("as_if_large")
    expected_documents, expected_audit = replay_sequentially(tables)
    assert (
        collect_rows(queries.hospital_requests_replay(spark, tables))
        == expected_documents
    )
    assert collect_rows(queries.hospital_request_audit(spark, tables)) == expected_audit


def numbered(*requests):
    return [
        {
            "request_id": request_id,
            "request_type": request_type,
            "payload": json.dumps(payload),
        }
        for request_id, (request_type, payload) in enumerate(requests, start=1)
    ]


VISIT = {
    "entity_type": "appointment",
    "manual_id": 9,
    "status": "Scheduled",
    "doctor": {"role": "Surgeon"},
}


def test_rebuild_overwrites_collection_and_preserves_unmodified_fields(spark, tmp_path):
    requests = numbered(
        ("insert", VISIT),
        ("insert", "no object"),
        ("set_status", {"manual_id": 9, "status": "Done"}),
    )
    target = tmp_path / "hospital"
    spark.range(5).write.parquet(str(target / "documents"))
    source = write_source(spark, "hospital_requests", requests, tmp_path / "requests")
    rebuilt_df = replay.rebuild_collection(spark, source, str(target))
    assert collect_rows(
        rebuilt_df.select("doc_id", "status", "doctor.role", "appointment")
    ) == [(1, "Scheduled", "Surgeon", {"date": None, "status": "Done", "reason": None})]
    assert collect_rows(spark.read.parquet(str(target / "unreadable"))) == [
        (2, "insert", '"no object"')
    ]


def test_flattened_export_has_dotted_headers(spark, tmp_path):
    collection.export_flattened_documents(
        make_source_df(spark, "hospital_requests", numbered(("insert", VISIT))),
        str(tmp_path / "flat"),
    )
    [row] = read_csv_strings(spark, str(tmp_path / "flat")).collect()
    assert (row["doctor.role"], row["patient.patient_id"], row["manual_id"]) == (
        "Surgeon",
        None,
        "9",
    )


def test_bulk_delete_logs_deleted_count(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "ledgerwind")
    requests = numbered(
        ("delete_one", {"manual_id": 9}), ("insert", VISIT), ("insert", VISIT)
    )
    remaining_df = collection.delete_documents(
        make_source_df(spark, "hospital_requests", requests), str(tmp_path / "out")
    )
    assert collect_rows(remaining_df.select("doc_id")) == [(3,)]
    assert "Deleted 1 documents" in caplog.text
