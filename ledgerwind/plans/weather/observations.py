"""Weather observations: one measurement per city and time, regardless of how often it was polled.

Records are deduplicated on the payload's city ID and observation time. The first is kept; revisions are ignored.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    posexplode_outer,
    struct,
    zeroifnull,
)

from ledgerwind.functions.dates import epoch_to_utc, utc_date
from ledgerwind.functions.numbers import kelvin_to_celsius
from ledgerwind.operators.constraints import find_duplicate_keys
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.plans.weather.answers import (
    PAYLOAD_SCHEMA,
    CONDITIONS_TYPE,
    COORD_TYPE,
    WIND_TYPE,
    first_description,
    parse_responses,
    read_responses,
    route_responses,
    filter_valid,
)
from ledgerwind.sources.tables import AppendTable
from ledgerwind.sources.weather_service import FETCH_ORDER

KEY = ("city_id", "obs_time")
OBSERVATION_SCHEMA = f"""
    city_id bigint, obs_time timestamp, city struct<id bigint, name string, country string, coord {COORD_TYPE}>,
    main struct<temp_c double, feels_like_c double, pressure_hpa int, humidity_pct int>, wind {WIND_TYPE},
    clouds_pct int, visibility_m int, weather {CONDITIONS_TYPE}, ingest_time timestamp, response_id bigint,
    day date"""

_READING_FIELDS = (
    "id bigint, name string, dt bigint, main struct<temp double, humidity int>"
)


def parse_polled_responses(
    responses_df: DataFrame, schema: str = _READING_FIELDS
) -> DataFrame:
    """Parse responses to lookups by ID. A valid payload must have a timestamp and a ``main`` object."""
    validation_rules = {
        "no_time": epoch_to_utc("answer.dt").isNotNull(),
        "no_main": col("answer.main").isNotNull(),
    }
    return parse_responses(responses_df, "id", schema, validation_rules)


def extract_readings(responses_df: DataFrame) -> DataFrame:
    """Extract valid readings, including duplicates, as narrow flat rows for jobs that do not need full documents."""
    readings_df = filter_valid(parse_polled_responses(responses_df)).select(
        col("answer.id").alias("city_id"),
        epoch_to_utc("answer.dt").alias("obs_time"),
        col("answer.name").alias("city_name"),
        col("answer.main.temp").alias("kelvin"),
        kelvin_to_celsius("answer.main.temp").alias("temp_c"),
        col("answer.main.humidity").alias("humidity_pct"),
        *FETCH_ORDER,
    )
    return readings_df.withColumn("day", utc_date("obs_time"))


def build_observation(valid_df: DataFrame) -> DataFrame:
    """Convert valid, fully parsed responses to nested documents in Celsius. ``ingest_time`` is the fetch time."""
    observations_df = valid_df.select(
        col("answer.id").alias("city_id"),
        epoch_to_utc("answer.dt").alias("obs_time"),
        struct("answer.id", "answer.name", "answer.sys.country", "answer.coord").alias(
            "city"
        ),
        struct(
            kelvin_to_celsius("answer.main.temp").alias("temp_c"),
            kelvin_to_celsius("answer.main.feels_like").alias("feels_like_c"),
            col("answer.main.pressure").alias("pressure_hpa"),
            col("answer.main.humidity").alias("humidity_pct"),
        ).alias("main"),
        "answer.wind",
        col("answer.clouds.all").alias("clouds_pct"),
        col("answer.visibility").alias("visibility_m"),
        "answer.weather",
        col("fetched_at").alias("ingest_time"),
        "response_id",
    )
    return observations_df.withColumn("day", utc_date("obs_time"))


def flatten_observations(observations_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten each stored observation into a single row, followed by any ``extra_cols``."""
    return observations_df.select(
        *KEY,
        col("city.name").alias("city_name"),
        "city.country",
        "city.coord.*",
        "main.*",
        col("wind.speed").alias("wind_speed"),
        col("wind.deg").alias("wind_deg"),
        "clouds_pct",
        "visibility_m",
        array_size("weather").alias("weather_count"),
        first_description("weather").alias("first_description"),
        "ingest_time",
        *extra_cols,
    )


def flatten_conditions(observations_df: DataFrame) -> DataFrame:
    """Explode ``weather`` into flat rows with 1-based positions. A null or empty array yields position 0."""
    exploded_df = observations_df.select(
        "*", posexplode_outer("weather").alias("place", "condition")
    )
    position = zeroifnull(col("place") + 1).alias("weather_position")
    return flatten_observations(
        exploded_df, position, col("wind.gust").alias("wind_gust"), col("condition")
    ).select(
        *(*KEY, "weather_position", "city_name", "country", "lon", "lat"),
        *(
            "temp_c",
            "feels_like_c",
            "pressure_hpa",
            "humidity_pct",
            "wind_speed",
            "wind_deg",
            "wind_gust",
        ),
        *("clouds_pct", "visibility_m", "weather_count"),
        *[
            col("condition")[name].alias(f"weather_{name}")
            for name in ("id", "main", "description", "icon")
        ],
        "ingest_time",
    )


def observation_collection(spark: SparkSession, target: str) -> AppendTable:
    """Return the observations table, partitioned by UTC day so that a load scans only the affected partitions."""
    return AppendTable(
        spark, f"{target}/observations", OBSERVATION_SCHEMA, partition_by="day"
    )


def store_observations(
    responses_df: DataFrame,
    target: str,
    then: Callable[[DataFrame], None] | None = None,
) -> None:
    """Insert new observations and quarantine invalid responses.

    The ``then`` callback receives all valid incoming observations, whether or not they were inserted.
    """
    table = observation_collection(responses_df.sparkSession, target)

    def insert_observations(valid_df: DataFrame) -> None:
        incoming_df = build_observation(valid_df)
        table.insert_if_absent(incoming_df, KEY, ["ingest_time", "response_id"])
        if then:
            then(incoming_df)

    route_responses(
        parse_polled_responses(responses_df, PAYLOAD_SCHEMA),
        insert_observations,
        target,
    )


def load_observations(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load deduplicated observations from the responses at ``source`` and return the flattened table."""
    store_observations(read_responses(spark, source), target)
    return flatten_observations(observation_collection(spark, target).read())


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the first fetched reading per observation from the output of :func:`extract_readings`."""
    return first_per_key(
        readings_df.select(*KEY, "city_name", "day", "temp_c", *FETCH_ORDER),
        KEY,
        FETCH_ORDER,
    )


def compute_daily_temperature_stats(observations_df: DataFrame) -> DataFrame:
    """Compute the min, max and mean temperature per city and day. ``samples`` includes null temperatures."""
    return observations_df.groupBy("city_id", "city_name", "day").agg(
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        avg("temp_c").alias("avg_temp"),
        count("*").alias("samples"),
    )


def compute_stored_daily_stats(
    spark: SparkSession, target: str, days: Collection[str] | None = None
) -> DataFrame:
    """Run :func:`compute_daily_temperature_stats` on the observations at ``target``, optionally limited to ``days``."""
    stored_df = observation_collection(spark, target).read(days)
    observations_df = stored_df.select(
        "city_id", col("city.name").alias("city_name"), "day", "main.temp_c"
    )
    return compute_daily_temperature_stats(observations_df)


def find_key_conflicts(readings_df: DataFrame) -> DataFrame:
    """Find duplicate keys in the output of :func:`extract_readings` and count their distinct temperatures."""
    return find_duplicate_keys(
        readings_df,
        KEY,
        nulls_distinct=False,
        distinct_temps=count_distinct("kelvin"),
        first_fetched_at=F.min("fetched_at"),
        last_fetched_at=F.max("fetched_at"),
    ).withColumnRenamed("row_count", "deliveries")
