"""Trip summaries, rankings and metrics. Unless noted, each function accepts raw or cleaned trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, zeroifnull

from ledgerwind.functions.formatting import format_count, format_percent
from ledgerwind.functions.numbers import safe_ratio
from ledgerwind.operators.ranking import (
    top_row,
    ranking_order,
    top_k_per_key,
    top_k_rows,
)
from ledgerwind.operators.running import add_row_numbers
from ledgerwind.operators.summaries import (
    safe_corr,
    add_share_of_total,
    combine_single_rows,
)
from ledgerwind.plans.rides.trips import clean_trips, read_trip_file
from ledgerwind.workspace import materialize

TOP_K = 10
LOCATION_COLUMNS = ("pickup_location", "drop_location")


def city_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, total fare and mean fare by city, ordered by descending trip count."""
    city_stats = trips.groupBy("city").agg(
        count("*").alias("num_trips"),
        F.sum("fare_amount").alias("total_fare"),
        avg("fare_amount").alias("avg_fare"),
    )
    return city_stats.orderBy(*ranking_order(["num_trips"], ["city"]))


def payment_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, share, total fare and mean fare (all and completed trips) by payment type."""
    payment_stats = trips.groupBy("payment_type").agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        avg("fare_amount").alias("avg_fare"),
        _mean_fare(col("drop_time").isNotNull()).alias("avg_fare_finished"),
    )
    return add_share_of_total(payment_stats, trip_share="trip_count").select(
        "payment_type",
        "trip_count",
        "trip_share",
        "total_fare",
        "avg_fare",
        "avg_fare_finished",
    )


def top_fares(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` trips with the highest fares."""
    trip_fares = trips.select(
        "trip_id", "fare_amount", "city", "payment_type", *LOCATION_COLUMNS
    )
    return top_k_rows(trip_fares, ["fare_amount"], k)


def top_locations(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` pickup and top ``k`` drop-off locations by trip count, using a single scan."""
    locations = trips.select(
        col("pickup_location").alias("pickup"), col("drop_location").alias("drop")
    )
    unpivoted = locations.unpivot([], ["pickup", "drop"], "side", "location")
    location_counts = unpivoted.groupBy("side", "location").agg(
        count("*").alias("num_trips")
    )
    ranked = top_k_per_key(
        location_counts, ["side"], ranking_order(["num_trips"], ["location"]), k
    )
    return ranked.select("side", "place", "location", "num_trips")


def compute_breakdowns(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank trip counts in a single scan: the top ``k`` per location type, plus all cities and payment types."""
    unpivoted = trips.unpivot(
        ["fare_amount"],
        [*LOCATION_COLUMNS, "city", "payment_type"],
        "breakdown",
        "label",
    )
    city_fare = when(col("breakdown") == "city", col("fare_amount"))
    aggregated = materialize(
        unpivoted.groupBy("breakdown", "label").agg(
            count("*").alias("num_trips"), F.sum(city_fare).alias("total_fare")
        )
    )
    sort_order = ranking_order(["num_trips"], ["label"])
    is_location = col("breakdown").isin(*LOCATION_COLUMNS)
    location_ranks = top_k_per_key(
        aggregated.filter(is_location), ["breakdown"], sort_order, k
    )
    other_ranks = add_row_numbers(
        aggregated.filter(~is_location), sort_order, "place", keys=["breakdown"]
    )
    return location_ranks.unionByName(other_ranks).select(
        "breakdown", col("place").cast("int"), "label", "num_trips", "total_fare"
    )


def compute_insights(cleaned_trips: DataFrame) -> DataFrame:
    """Summarize cleaned trips in one row: totals, payment metrics, top city and trip, and fare/duration correlation."""
    trips = materialize(
        cleaned_trips.select(
            "trip_id", "city", "payment_type", "fare_amount", "duration_min"
        )
    )
    totals = trips.agg(
        count("*").alias("total_trips"),
        F.sum("fare_amount").alias("total_fare"),
        *_payment_shares(),
        _mean_fare(_is_payment_type("Cash")).alias("avg_fare_cash"),
        _mean_fare(_is_payment_type("Online")).alias("avg_fare_online"),
        safe_corr("fare_amount", "duration_min").alias("corr_fare_duration"),
    )
    top_city = _top_city(trips).fillna({"top_city": "Unknown"})
    top_trip = top_row(trips.select("trip_id", "fare_amount"), ["fare_amount"]).toDF(
        "top_trip_id", "top_fare"
    )
    *metric_cols, corr_col = totals.columns
    return combine_single_rows(totals, top_city, top_trip).select(
        *metric_cols, *top_city.columns, *top_trip.columns, corr_col
    )


def trip_file_insights(spark: SparkSession, source: str) -> DataFrame:
    """Clean the trip CSV at ``source`` and return one row of summary metrics."""
    return compute_insights(clean_trips(read_trip_file(spark, source)))


def headline_report(trips: DataFrame) -> DataFrame:
    """Return one row of headline metrics, with numeric values and formatted display strings."""
    totals = trips.agg(
        count("*").alias("total_trips"),
        format_count(count("*")).alias("total_trips_text"),
        zeroifnull(F.sum("fare_amount")).alias("total_fare"),
        *_payment_shares(),
    ).withColumns(
        {
            f"{name}_text": format_percent(name)
            for name in ("cash_share", "online_share")
        }
    )
    top_trip = top_row(
        trips.select("trip_id", "fare_amount", *LOCATION_COLUMNS, "city"),
        ["fare_amount"],
    ).toDF(
        "top_trip_id",
        "top_trip_fare",
        "top_trip_pickup",
        "top_trip_drop",
        "top_trip_city",
    )
    return combine_single_rows(totals, _top_city(trips), top_trip)


def _top_city(trips: DataFrame) -> DataFrame:
    return top_row(trips.groupBy("city").count(), ["count"]).toDF(
        "top_city", "top_city_trips"
    )


def _is_payment_type(payment_type: str) -> Column:
    return col("payment_type") == payment_type


def _payment_shares() -> list[Column]:
    return [
        safe_ratio(count_if(_is_payment_type("Cash")), count("*")).alias("cash_share"),
        safe_ratio(count_if(_is_payment_type("Online")), count("*")).alias(
            "online_share"
        ),
    ]


def _mean_fare(condition: Column) -> Column:
    return avg(when(condition, col("fare_amount")))
