"""GeoJSON and EWKT points for loading into spatial databases. Both formats put longitude first."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct, when

from ledgerwind.functions.columns import ColumnOrName, as_column

WGS_84 = 4326


def geojson_point(coord: ColumnOrName) -> Column:
    """Build a GeoJSON point from a struct with ``lon`` and ``lat``, returning null if the struct is null."""
    coord = as_column(coord)
    point = struct(
        lit("Point").alias("type"),
        array(coord["lon"], coord["lat"]).alias("coordinates"),
    )
    return when(coord.isNotNull(), point)


def ewkt_point(
    longitude: ColumnOrName, latitude: ColumnOrName, srid: int = WGS_84
) -> Column:
    """Format a point as Extended Well-Known Text (EWKT), such as ``SRID=4326;POINT(73.8 18.5)``."""
    x, y = (as_column(degrees).cast("string") for degrees in (longitude, latitude))
    return concat(lit(f"SRID={srid};POINT("), x, lit(" "), y, lit(")"))
