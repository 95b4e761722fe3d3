"""Library-specific settings, read from the Spark session config."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.ledgerwind.maxGroupRows"
CSV_LINE_BREAKS = "spark.ledgerwind.csv.lineBreaks"
JDBC_PREFIX = "spark.ledgerwind.jdbc."
WEATHER_PREFIX = "spark.ledgerwind.weather."


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as hot and split across tasks in joins and windows."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def csv_line_breaks(spark: SparkSession) -> bool:
    """Return whether multiline CSV fields are enabled. If not, Spark can split large files across tasks."""
    return spark.conf.get(CSV_LINE_BREAKS, "true").lower() != "false"


def weather_url(spark: SparkSession) -> str | None:
    """Return the URL of the live weather service, if configured."""
    return spark.conf.get(f"{WEATHER_PREFIX}url", None)


def weather_lookup(spark: SparkSession) -> str:
    """Return the location lookup type: ``name``, ``id`` or ``coord``."""
    return spark.conf.get(f"{WEATHER_PREFIX}lookupBy", "coord")


def weather_limits(spark: SparkSession) -> dict[str, float]:
    """Return the rate limit, connection count and timeout for the live weather service."""
    return {
        "calls_per_second": float(
            spark.conf.get(f"{WEATHER_PREFIX}callsPerSecond", "1")
        ),
        "connections": int(spark.conf.get(f"{WEATHER_PREFIX}connections", "1")),
        "timeout_seconds": float(
            spark.conf.get(f"{WEATHER_PREFIX}timeoutSeconds", "20")
        ),
    }


def jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the database ``url``, number of ``connections`` and any Spark JDBC options, such as ``user``."""
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(JDBC_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_PREFIX)
    }
