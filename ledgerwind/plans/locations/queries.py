"""Location jobs that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.plans.locations import places
from ledgerwind.sources.catalog import read_table
from ledgerwind.sources.csv import export_temp_csv
from ledgerwind.workspace import new_folder


def locations_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the place files and return one row per city name, with a point geometry."""
    target = new_folder(spark, "locations")
    places.load_locations(
        spark, export_temp_csv(read_table(spark, tables, "city_file")), target
    )
    return (
        places.location_table(spark, target)
        .read()
        .select("city_name", "latitude", "longitude", "geom")
    )


def locations_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the input row counts, acceptance status and loaded row count for each place file."""
    raw_rows = read_table(spark, tables, "city_file")
    return places.audit_files(raw_rows, places.clean_locations(raw_rows))


def location_fetch_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the locations for one fetch run, limited to the weather service's quota."""
    return places.select_fetch_batch(
        places.clean_locations(read_table(spark, tables, "city_file"))
    )
