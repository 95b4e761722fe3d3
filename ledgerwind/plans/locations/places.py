"""Clean, audit and load place files.

Input rows hold raw string values, plus the lineage columns ``line_id`` (read order) and ``source_file``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerwind.functions.columns import all_present
from ledgerwind.functions.geo import ewkt_point
from ledgerwind.functions.numbers import parse_finite
from ledgerwind.functions.text import null_if_missing
from ledgerwind.operators.cleaning import cast_or_drop_batches, conversion_fails
from ledgerwind.operators.joins import lookup_with_default
from ledgerwind.operators.ranking import first_per_key, rank_first_k_rows
from ledgerwind.sources import files
from ledgerwind.sources.catalog import SCHEMAS
from ledgerwind.sources.csv import read_csv_with_lineage
from ledgerwind.sources.tables import VersionedTable
from ledgerwind.values import empty_dataframe
from ledgerwind.workspace import materialize

log = logging.getLogger(__name__)

# Maximum number of locations to request from the weather service per fetch run.
FETCH_QUOTA = 100

LOCATION_SCHEMA = """
    city_name string, latitude double, longitude double, geom string, line_id bigint, load_number int"""

# Maps alternative source file headers to canonical column names.
HEADER_NAMES = {
    "AccentCity": "accent_city",
    "Latitude": "latitude",
    "Longitude": "longitude",
}


def clean_locations(raw_rows: DataFrame) -> DataFrame:
    """Parse coordinates and deduplicate by city name, keeping the first complete row from the accepted files.

    A single non-numeric coordinate rejects the whole file, since it suggests that the columns are misaligned.
    """
    complete_rows = raw_rows.filter(_is_complete()).select(
        col("accent_city").alias("city_name"),
        "latitude",
        "longitude",
        "line_id",
        "source_file",
    )
    return first_per_key(
        cast_or_drop_batches(complete_rows, _parse_coordinates(), "source_file"),
        ["city_name"],
        ["line_id"],
    )


def audit_files(raw_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each file's read, complete, invalid and loaded row counts, and whether it was accepted."""
    file_counts = raw_rows.groupBy("source_file").agg(
        count("*").alias("rows_read"),
        count_if(_is_complete()).alias("rows_complete"),
        count_if(_is_complete() & conversion_fails(_parse_coordinates())).alias(
            "rows_invalid"
        ),
    )
    audit = file_counts.withColumn("accepted", col("rows_invalid") == 0)
    loaded_counts = locations.groupBy("source_file").agg(
        count("*").alias("rows_loaded")
    )
    return lookup_with_default(
        audit, loaded_counts, ["source_file"], {"rows_loaded": 0}
    )


def select_fetch_batch(locations: DataFrame, quota: int = FETCH_QUOTA) -> DataFrame:
    """Return the first ``quota`` cleaned or stored locations in load order."""
    sort_cols = [
        name for name in ("load_number", "line_id") if name in locations.columns
    ]
    return rank_first_k_rows(locations, sort_cols, quota).select(
        "place", "city_name", "latitude", "longitude"
    )


def location_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the locations table. Each load writes a single partition, so loads are atomic."""
    return VersionedTable(spark, path, LOCATION_SCHEMA, partition_by="load_number")


def append_locations(locations: DataFrame, target: str) -> None:
    """Append cleaned locations, with a point geometry, to the table at ``target``."""
    table = location_table(locations.sparkSession, target)
    table.add_partition(
        locations.drop("source_file").withColumn(
            "geom", ewkt_point("longitude", "latitude")
        )
    )


def load_locations(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the place CSV files at ``source`` into the table at ``target`` and return the per-file audit."""
    if not files.has_data(spark, source):
        log.error("There are no place files at %s; nothing was loaded", source)
        empty_df = empty_dataframe(spark, SCHEMAS["city_file"])
        return audit_files(empty_df, clean_locations(empty_df))

    source_rows = read_csv_with_lineage(spark, source).withColumnsRenamed(HEADER_NAMES)
    raw_rows = materialize(
        source_rows.select("line_id", "source_file", *HEADER_NAMES.values())
    )
    locations = materialize(clean_locations(raw_rows))
    audit = materialize(audit_files(raw_rows, locations))
    append_locations(locations, target)
    _log_audit(audit)
    return audit


def _log_audit(audit: DataFrame) -> None:
    for rejected in audit.filter(~col("accepted")).toLocalIterator():
        log.warning(
            "Rejected %s: %d lines have a bad coordinate",
            rejected.source_file,
            rejected.rows_invalid,
        )
    complete_count, loaded_count = (
        audit.filter("accepted")
        .agg(F.sum("rows_complete"), F.sum("rows_loaded"))
        .first()
    )
    log.info(
        "%d usable lines gave %d locations after removing repeated names",
        complete_count or 0,
        loaded_count or 0,
    )


def _is_complete() -> Column:
    return all_present(*map(null_if_missing, ("accent_city", "latitude", "longitude")))


def _parse_coordinates() -> dict[str, Column]:
    return {name: parse_finite(name) for name in ("latitude", "longitude")}
