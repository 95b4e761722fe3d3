"""DuckDB SQL equivalents of the bulk hospital queries. The ordered request replay has no SQL equivalent."""

from ledgerwind.plans.sql_terms import json_field, json_object, try_parse_bigint


def _text_field(path: str) -> str:
    return json_field("doc", path, "VARCHAR")


def _integer_field(path: str) -> str:
    extended_json_exprs = [
        try_parse_bigint(_text_field(f'{path}."{type_key}"'))
        for type_key in ("$numberInt", "$numberLong")
    ]
    return f"coalesce({json_field('doc', path, 'BIGINT')}, {', '.join(extended_json_exprs)})"


_DOCUMENTS_CTES = f"""requests AS (
    SELECT request_type, request_id AS doc_id, {_text_field('_id."$oid"')} AS object_id,
           {_integer_field("record_id")} AS record_id, {_text_field("entity_type")} AS entity_type,
           {_integer_field("patient.patient_id")} AS patient_patient_id, {_text_field("patient.name")} AS patient_name,
           {_text_field("patient.dob")} AS patient_dob, {_text_field("patient.contact")} AS patient_contact,
           {_text_field("patient.condition")} AS patient_condition,
           {_text_field("doctor.doctor_name")} AS doctor_doctor_name, {_text_field("doctor.role")} AS doctor_role,
           {_text_field("doctor.department")} AS doctor_department, {_text_field("appointment.date")} AS appointment_date,
           {_text_field("appointment.status")} AS appointment_status,
           {_text_field("appointment.reason")} AS appointment_reason,
           {_text_field("medical_record.type")} AS medical_record_type,
           {_text_field("medical_record.content")} AS medical_record_content, {_integer_field("patient_id")} AS patient_id,
           {_text_field("doctor_name")} AS doctor_name, {_text_field("date")} AS date, {_text_field("reason")} AS reason,
           {_text_field("status")} AS status, {_integer_field("manual_id")} AS manual_id
    FROM (SELECT *, {json_object("payload")} AS doc FROM hospital_requests) WHERE doc IS NOT NULL),
inserted AS (SELECT * EXCLUDE (request_type) FROM requests WHERE request_type = 'insert')"""

FLAT_DOCUMENTS = f"WITH {_DOCUMENTS_CTES} SELECT * FROM inserted"

PATIENT_RECORDS = f"""
WITH {_DOCUMENTS_CTES}, mentions AS (
    SELECT patient_patient_id AS patient_id, doc_id, 'nested' AS path, entity_type, object_id FROM inserted
    UNION ALL SELECT patient_id, doc_id, 'top', entity_type, object_id FROM inserted)
SELECT patient_id, doc_id, CASE WHEN count(*) = 2 THEN 'both' ELSE min(path) END AS matched_on,
       entity_type, object_id
FROM mentions WHERE patient_id IN (SELECT patient_id FROM requests WHERE request_type = 'read')
GROUP BY patient_id, doc_id, entity_type, object_id
"""

UPDATED_STATUSES = f"""
WITH {_DOCUMENTS_CTES}, firsts AS (
    SELECT manual_id, min(doc_id) AS target FROM inserted WHERE entity_type = 'appointment' GROUP BY manual_id),
changes AS (
    SELECT target, status AS new_status FROM requests JOIN firsts USING (manual_id)
    WHERE request_type = 'set_status' QUALIFY row_number() OVER (PARTITION BY target ORDER BY doc_id DESC) = 1)
SELECT doc_id, manual_id, target IS NOT NULL AS updated,
       CASE WHEN updated THEN new_status ELSE appointment_status END AS appointment_status,
       appointment_date, appointment_reason, status
FROM inserted LEFT JOIN changes ON target = doc_id
"""

DOCUMENTS_AFTER_DELETES = f"""
WITH {_DOCUMENTS_CTES}, quotas AS (
    SELECT manual_id, count(*) AS quota FROM requests WHERE request_type = 'delete_one' GROUP BY manual_id)
SELECT doc_id, object_id, manual_id, entity_type
FROM inserted
ANTI JOIN (SELECT object_id FROM requests WHERE request_type = 'delete_by_id') USING (object_id)
LEFT JOIN quotas USING (manual_id)
QUALIFY row_number() OVER (PARTITION BY manual_id ORDER BY doc_id) > coalesce(quota, 0)
"""
