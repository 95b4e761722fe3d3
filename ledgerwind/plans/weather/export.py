"""Import and export observations as Extended JSON files for use with a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    substring,
    to_json,
    unix_micros,
)

from ledgerwind.functions.dates import utc_date
from ledgerwind.plans.weather.observations import KEY, observation_collection
from ledgerwind.sources.extended_json import read_extended_json, document_sink

OBJECT_ID_DIGITS = 24
EXPORT_SCHEMA = """
    _id string, city struct<id bigint, name string>, obs_time timestamp, ingest_time timestamp,
    main struct<humidity_pct int>"""
DOCUMENT_FIELDS = (
    "city",
    "obs_time",
    "main",
    "wind",
    "clouds_pct",
    "visibility_m",
    "weather",
    "ingest_time",
)


def export_collection(spark: SparkSession, collection: str, target: str) -> DataFrame:
    """Back up the full observation documents in ``collection`` to the new directory ``target`` and return them.

    Object ids are derived from the observation key, so they are stable across backups.
    """
    key = to_json(struct("city_id", unix_micros("obs_time").alias("time")))
    object_id = substring(sha2(key, 256), 1, OBJECT_ID_DIGITS).alias("_id")
    documents = (
        observation_collection(spark, collection)
        .read()
        .select(object_id, *DOCUMENT_FIELDS)
    )
    document_sink(documents, target)
    return documents


def import_collection(spark: SparkSession, source: str, collection: str) -> DataFrame:
    """Insert the exported observations at ``source`` into ``collection`` if absent, and return the full collection."""
    table = observation_collection(spark, collection)
    documents = read_extended_json(
        spark, source, table.read([]).select(*DOCUMENT_FIELDS).schema, materialized=True
    )
    derived_columns = {
        "city_id": col("city.id"),
        "day": utc_date("obs_time"),
        "response_id": lit(None).cast("bigint"),
    }
    table.insert_if_absent(documents.withColumns(derived_columns), KEY, ["ingest_time"])
    return table.read()


def export_observations(observations: DataFrame, target: str) -> None:
    """Write one document per observation. The object id encodes the response id, so exports are repeatable."""
    documents = observations.select(
        lpad(lower(F.hex("response_id")), OBJECT_ID_DIGITS, "0").alias("_id"),
        struct(col("city_id").alias("id"), col("city_name").alias("name")).alias(
            "city"
        ),
        "obs_time",
        col("fetched_at").alias("ingest_time"),
        struct("humidity_pct").alias("main"),
    )
    document_sink(documents, target, iso_dates=["obs_time"])


def read_observation_export(spark: SparkSession, source: str) -> DataFrame:
    """Read exported observations and flatten them into scalar columns."""
    return read_extended_json(spark, source, EXPORT_SCHEMA).select(
        col("_id").alias("object_id"),
        col("city.id").alias("city_id"),
        col("city.name").alias("city_name"),
        "obs_time",
        "ingest_time",
        "main.humidity_pct",
    )
