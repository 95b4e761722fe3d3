"""Replay requests with sequential semantics using set-based operations.

A request's effect depends on which documents exist when it runs. That is determined by when each
document is inserted and deleted, so the replay computes document lifetimes in bulk:

1. A document *expires* at the first matching ``delete_by_id`` after its insert.
2. Documents that share a ``manual_id`` form a FIFO queue. Each ``delete_one`` dequeues the oldest
   unexpired document. Together with step 1, this determines every deletion.
3. An appointment is the *first match* from when all earlier appointments with its ``manual_id`` are deleted
   until its own deletion. A ``set_status`` updates the appointment whose interval contains the request.

Every step splits large groups to handle skew, so a hot key with a third of all requests still spans many tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from ledgerwind.operators.documents import set_field
from ledgerwind.operators.joins import lookup_join
from ledgerwind.operators.queues import assign_fifo_turns
from ledgerwind.operators.running import (
    running_count_if,
    running_max,
    running_min,
    aggregate_preceding_rows,
)
from ledgerwind.plans.hospital.collection import (
    DELETE_BY_ID,
    DELETE_ONE,
    INSERT,
    SET_STATUS,
    STATUS_PATH,
    get_inserted_documents,
    is_appointment,
    is_request_type,
    parse_requests,
)
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.tables import write_table
from ledgerwind.workspace import materialize

MUTATION_TYPES = (INSERT, SET_STATUS, DELETE_ONE, DELETE_BY_ID)

_REPLAY_FIELDS = ("_id", "entity_type", "appointment", "status", "manual_id")
_NO_EXPIRY = 2**63 - 1


class RequestEffects(NamedTuple):
    """The deletions and status updates produced by a replay.

    ``removals`` holds the ``doc_id`` of each deleted document and the ``request_id`` that deleted it.
    ``status_changes`` holds each matched ``request_id``, its ``doc_id`` and ``status``, and whether the
    request ``modified`` the document.
    """

    removals: DataFrame
    status_changes: DataFrame


def resolve_effects(parsed: DataFrame) -> RequestEffects:
    """Match each parsed request to its target document. Only IDs and statuses are shuffled."""
    valid_requests = parsed.filter(col("content").isNotNull()).select(
        "request_id", "request_type", "content.*"
    )
    events = materialize(
        valid_requests.select(
            "request_id",
            "request_type",
            "_id",
            "manual_id",
            is_appointment().alias("is_appointment"),
            when(is_request_type(INSERT), col(STATUS_PATH))
            .otherwise(col("status"))
            .alias("status"),
        )
    )
    keyed_events = events.filter(col("manual_id").isNotNull())
    documents = materialize(_with_expiry(events))
    delete_matches = _match_delete_one_requests(
        documents, keyed_events.filter(is_request_type(DELETE_ONE))
    )
    lifetimes = materialize(
        documents.join(delete_matches, "doc_id", "left").withColumn(
            "removed_by", coalesce("taken_by", "expires")
        )
    )
    return RequestEffects(
        removals=lifetimes.select(
            "doc_id", col("removed_by").alias("request_id")
        ).dropna(),
        status_changes=_match_status_changes(
            _first_match_intervals(lifetimes),
            keyed_events.filter(is_request_type(SET_STATUS)),
        ),
    )


def replay(parsed: DataFrame) -> DataFrame:
    """Apply all parsed requests and return the remaining documents with all their fields."""
    effects = resolve_effects(parsed)
    remaining = get_inserted_documents(parsed).join(
        effects.removals, "doc_id", "left_anti"
    )
    latest_statuses = effects.status_changes.groupBy("doc_id").agg(
        max_by("status", "request_id").alias("value")
    )
    return set_field(remaining, latest_statuses, "doc_id", STATUS_PATH).drop("updated")


def rebuild_collection(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replay the Parquet requests at ``source`` against an empty collection and return the stored documents.

    Overwrites ``documents`` under ``target``. Malformed requests are quarantined in ``unreadable``.
    """
    parsed = parse_requests(
        spark.read.schema(SCHEMAS["hospital_requests"]).parquet(source)
    )
    malformed_requests = parsed.filter(col("content").isNull()).select(
        "request_id", "request_type", col("unreadable").alias("payload")
    )
    write_table(malformed_requests, f"{target}/unreadable", "overwrite")
    return write_table(replay(parsed), f"{target}/documents", "overwrite")


def audit_requests(requests: DataFrame) -> DataFrame:
    """Return the total, unreadable, matched and modified request counts for each mutation type."""
    parsed = parse_requests(
        requests.filter(is_request_type(*MUTATION_TYPES)), _REPLAY_FIELDS
    )
    effects = resolve_effects(parsed)
    deletions = effects.removals.select(
        "request_id", lit(True).alias("modified")
    ).distinct()
    matches = deletions.union(effects.status_changes.select("request_id", "modified"))
    mutations = parsed.select(
        "request_id", "request_type", col("content").isNotNull().alias("readable")
    )
    outcomes = mutations.join(matches, "request_id", "left")
    return outcomes.groupBy("request_type").agg(
        count("*").alias("requests"),
        count_if(~col("readable")).alias("unreadable"),
        count("modified").alias("matched"),
        count_if(col("modified") | (is_request_type(INSERT) & col("readable"))).alias(
            "modified"
        ),
    )


def _with_expiry(events: DataFrame) -> DataFrame:
    """Return the inserts with ``expires`` set to the request ID of the next matching ``delete_by_id``, if any."""
    is_delete_by_id = is_request_type(DELETE_BY_ID) & col("_id").isNotNull()
    events_with_expiry = aggregate_preceding_rows(
        events.filter(is_request_type(INSERT) | is_delete_by_id),
        ["_id"],
        [desc("request_id")],
        expires=running_min(when(is_delete_by_id, col("request_id"))),
    )
    return events_with_expiry.filter(is_request_type(INSERT)).select(
        col("request_id").alias("doc_id"),
        "manual_id",
        "is_appointment",
        "status",
        "expires",
    )


def _match_delete_one_requests(documents: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document deleted by a ``delete_one``, with the request ID as ``taken_by``."""
    event_time = explode(array("doc_id", "expires")).alias("moment")
    document_events = documents.select("manual_id", "doc_id", event_time).dropna()
    delete_events = deletes.select(
        "manual_id", lit(None).alias("doc_id"), col("request_id").alias("moment")
    )
    events = document_events.union(delete_events).toDF("queue", "member", "moment")
    is_delete = col("member").isNull()
    is_expiry = col("moment") > col("member")
    timeline = materialize(
        aggregate_preceding_rows(
            events, ["queue"], ["moment", "member"], turns=running_count_if(is_delete)
        )
    )

    first_turn = (F.min("turns") + 1).alias("first_turn")
    last_turn = F.max(when(is_expiry, col("turns"))).alias("last_turn")
    members = (
        timeline.filter(~is_delete)
        .groupBy("queue", "member")
        .agg(first_turn, last_turn)
    )
    ranked_deletes = timeline.filter(is_delete).select(
        "queue", (col("turns") + 1).alias("turn"), "moment"
    )
    # Documents inserted after their queue's last delete, or into a queue with no deletes, can never match.
    candidates = lookup_join(
        members,
        ranked_deletes.groupBy("queue").agg(F.max("turn").alias("turns")),
        ["queue"],
        "inner",
    )
    candidates = candidates.filter(col("first_turn") <= col("turns"))
    # Expiring after the last delete is equivalent to never expiring.
    assignments = assign_fifo_turns(
        candidates.withColumn("last_turn", nullif("last_turn", "turns"))
    )
    return (
        assignments.join(ranked_deletes, ["queue", "turn"])
        .select("member", "moment")
        .toDF("doc_id", "taken_by")
    )


def _first_match_intervals(lifetimes: DataFrame) -> DataFrame:
    """Return the intervals (``moment`` to ``until``) when an appointment is the first match for its ``manual_id``."""
    appointments = lifetimes.filter(
        col("is_appointment") & col("manual_id").isNotNull()
    ).select(
        "manual_id",
        "doc_id",
        "status",
        coalesce("removed_by", lit(_NO_EXPIRY)).alias("until"),
    )
    with_prior_end = aggregate_preceding_rows(
        appointments, ["manual_id"], ["doc_id"], others_gone=running_max(col("until"))
    )
    intervals = with_prior_end.withColumn(
        "moment", greatest("doc_id", "others_gone")
    ).drop("others_gone")
    return intervals.filter(col("moment") < col("until"))


def _match_status_changes(intervals: DataFrame, updates: DataFrame) -> DataFrame:
    """Match status updates to first-match intervals. The event preceding an update holds the previous status."""
    update_events = updates.select(
        "manual_id", col("request_id").alias("moment"), "status"
    )
    timeline = aggregate_preceding_rows(
        materialize(intervals.unionByName(update_events, allowMissingColumns=True)),
        ["manual_id"],
        ["moment"],
        period=running_max(when(col("doc_id").isNotNull(), struct("doc_id", "until"))),
        previous=running_max(struct("moment", "status")),
    )
    return timeline.filter(
        col("doc_id").isNull() & (col("moment") <= col("period.until"))
    ).select(
        col("moment").alias("request_id"),
        "period.doc_id",
        "status",
        (~col("status").eqNullSafe(col("previous.status"))).alias("modified"),
    )
