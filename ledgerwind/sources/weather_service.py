"""Clients for bulk location lookups against a current-weather API.

A *service* maps a DataFrame of requests to a DataFrame with one response per request. Requests have the
columns in ``REQUEST_COLUMNS``; responses follow the schema of the ``weather_responses`` log.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal

import pyarrow as pa
import requests as http
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from ledgerwind.functions.columns import all_present, as_schema
from ledgerwind.operators.changes import apply_defaults
from ledgerwind.operators.joins import lookup_join
from ledgerwind.operators.ranking import latest_per_key
from ledgerwind.sources.catalog import SCHEMAS

Service = Callable[[DataFrame], DataFrame]
LookupBy = Literal["name", "id", "coord"]

REQUEST_COLUMNS = ("lookup_by", "city", "city_id", "latitude", "longitude")
RESPONSE_SCHEMA = SCHEMAS["weather_responses"]
FETCH_ORDER = ("fetched_at", "response_id")
HTTP_OK, HTTP_NOT_FOUND = 200, 404

# Maps API query parameters to request columns for each lookup type.
QUERY_PARAMETERS = {
    "name": {"q": "city"},
    "id": {"id": "city_id"},
    "coord": {"lat": "latitude", "lon": "longitude"},
}


def build_weather_requests(locations_df: DataFrame, lookup_by: LookupBy) -> DataFrame:
    """Build one request per distinct location, skipping those missing a value required by the lookup.

    ``city`` holds the caller's name for the location, regardless of lookup type.
    """
    required_cols = QUERY_PARAMETERS[lookup_by].values()
    missing_cols = set(required_cols) - set(locations_df.columns)
    if missing_cols:
        raise ValueError(
            f"A lookup by {lookup_by} needs the columns {', '.join(sorted(missing_cols))}"
        )
    schema = as_schema(RESPONSE_SCHEMA)
    null_defaults = {
        name: lit(None).cast(schema[name].dataType) for name in REQUEST_COLUMNS
    }
    requests = apply_defaults(
        locations_df.withColumn("lookup_by", lit(lookup_by)), null_defaults
    )
    return (
        requests.filter(all_present(*required_cols)).select(*REQUEST_COLUMNS).distinct()
    )


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest logged response for each request, or returns status 404 if there is no match."""

    log: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        lookup_cols = {
            f"asked_{column}": when(col("lookup_by") == lookup_by, col(column))
            for lookup_by, params in QUERY_PARAMETERS.items()
            for column in params.values()
        }
        join_keys = ["lookup_by", *lookup_cols]
        requests = requests.withColumns(lookup_cols)
        log_df = self.log.withColumns(lookup_cols).select(
            *join_keys, *FETCH_ORDER, "http_status", "body"
        )
        # With few requests, Spark applies this semi join before shuffling any response bodies.
        latest_df = lookup_join(
            latest_per_key(log_df, join_keys, FETCH_ORDER),
            requests,
            join_keys,
            "left_semi",
            nulls_match=True,
        )
        status = when(col("response_id").isNull(), HTTP_NOT_FOUND).otherwise(
            col("http_status")
        )
        responses_df = lookup_join(
            requests, latest_df, join_keys, nulls_match=True
        ).withColumn("http_status", status)
        return responses_df.select(*as_schema(RESPONSE_SCHEMA).names)


@dataclass(frozen=True)
class HttpService:
    """Calls the live API at ``url`` from the executors.

    Requests are distributed across ``connections`` tasks with a combined rate limit of ``calls_per_second``.
    A timeout or connection error produces a response with a null status and body. Lookups by ID return Kelvin;
    the others return Celsius. Spark repeats the calls whenever it recomputes the result, so materialize it
    before use. ``open_session`` creates each task's HTTP session; use it to configure proxies or retries.
    """

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 20.0
    calls_per_second: float = 1.0
    connections: int = 1
    open_session: Callable[[], http.Session] = http.Session

    def __call__(self, requests: DataFrame) -> DataFrame:
        partitioned_df = requests.select(*REQUEST_COLUMNS).repartition(
            self.connections, *REQUEST_COLUMNS
        )
        schema = f"{partitioned_df.schema.toNullable().toDDL()}, fetched_at timestamp, http_status int, body string"
        fetched_df = partitioned_df.mapInArrow(self._caller(), schema)
        responses_df = fetched_df.withColumn(
            "response_id", xxhash64(*REQUEST_COLUMNS, "fetched_at")
        )
        return responses_df.select(*as_schema(RESPONSE_SCHEMA).names)

    def _caller(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        # The closures below capture plain values, so executors do not need this package installed.
        url = self.url
        api_key = self.api_key
        timeout = self.timeout_seconds
        open_session = self.open_session
        interval_seconds = self.connections / self.calls_per_second
        result_type = pa.struct(
            [
                ("fetched_at", pa.timestamp("us", "UTC")),
                ("http_status", pa.int32()),
                ("body", pa.string()),
            ]
        )

        def fetch_weather(session: http.Session, request: dict) -> dict:
            params = {
                name: request[column]
                for name, column in QUERY_PARAMETERS[request["lookup_by"]].items()
            }
            if request["lookup_by"] != "id":
                params["units"] = "metric"
            result = {"fetched_at": datetime.now(UTC)}
            try:
                response = session.get(
                    url, params={**params, "appid": api_key}, timeout=timeout
                )
            except http.RequestException:
                return result
            body = response.text.replace(api_key, "***") if api_key else response.text
            return {**result, "http_status": response.status_code, "body": body}

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_at = time.monotonic()
            with open_session() as session:
                for batch in batches:
                    results = []
                    for request in batch.to_pylist():
                        time.sleep(max(0.0, next_request_at - time.monotonic()))
                        next_request_at = time.monotonic() + interval_seconds
                        results.append(fetch_weather(session, request))
                    result_cols = pa.array(results, result_type).flatten()
                    yield pa.record_batch(
                        [*batch.columns, *result_cols],
                        [*batch.schema.names, *result_type.names],
                    )

        return fetch_partition
