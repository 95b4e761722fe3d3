"""Summaries, rankings and insights computed from cleaned listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from ledgerwind.functions.formatting import (
    NOT_AVAILABLE,
    format_amount,
    format_count,
    format_percent,
)
from ledgerwind.functions.numbers import safe_ratio
from ledgerwind.operators.ranking import top_row, ranking_order, top_k_rows
from ledgerwind.operators.summaries import (
    safe_corr,
    add_share_of_total,
    combine_single_rows,
)
from ledgerwind.plans.apps.listings import clean_listings, read_listing_file
from ledgerwind.workspace import materialize

TOP_K = 10
# Minimum number of reviews for a listing to be ranked by rating.
MIN_REVIEWS = 1000


def top_by_reviews(apps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` listings with the most reviews."""
    return top_k_rows(apps, ["reviews"], k)


def top_by_installs(apps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` listings with the most installs."""
    return top_k_rows(apps, ["installs"], k)


def top_paid_by_installs(apps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` paid listings with the most installs."""
    return top_by_installs(apps.filter(_is_app_type("Paid")), k)


def top_paid_by_rating(
    apps: DataFrame, min_reviews: int = MIN_REVIEWS, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` highest-rated paid listings with at least ``min_reviews``, breaking ties by review count."""
    return top_k_rows(
        _filter_paid_with_min_reviews(apps, min_reviews), ["rating", "reviews"], k
    )


def type_summary(apps: DataFrame) -> DataFrame:
    """Return the listing count, installs, their shares of the total and average rating per app type."""
    summary = _installs_as_double(_summarize_by(apps, "app_type", "app_count"))
    return add_share_of_total(
        summary, app_share="app_count", install_share="total_installs"
    ).select(
        "app_type",
        "app_count",
        "total_installs",
        "app_share",
        "install_share",
        "avg_rating",
    )


def category_summary(apps: DataFrame) -> DataFrame:
    """Return the listing count, installs and average rating per category, sorted by installs descending."""
    summary = _summarize_by(apps, "category", "num_apps")
    return _installs_as_double(
        summary.orderBy(*ranking_order(["total_installs"], ["category"]))
    )


def compute_insights(apps: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Compute one row of insights: totals, free vs. paid, top category, best paid app and price-rating correlation."""
    apps = materialize(apps)
    paid_rating = when(_is_app_type("Paid"), col("rating"))
    total_installs = F.sum(_installs_as_decimal()).cast("double")
    free_installs = F.sum(when(_is_app_type("Free"), _installs_as_decimal())).cast(
        "double"
    )
    totals = apps.agg(
        count("*").alias("total_apps"),
        total_installs.alias("total_installs"),
        safe_ratio(count_if(_is_app_type("Free")), count("*")).alias("free_share_apps"),
        safe_ratio(free_installs, total_installs).alias("free_share_installs"),
        avg(when(_is_app_type("Free"), col("rating"))).alias("avg_rating_free"),
        avg(paid_rating).alias("avg_rating_paid"),
        safe_corr("price", paid_rating).alias("corr_price_rating"),
    )
    top_category_stats = category_summary(apps).limit(1).fillna({"category": "Unknown"})
    top_category = top_category_stats.select("category", "total_installs").toDF(
        "top_category", "top_category_installs"
    )
    candidates = _filter_paid_with_min_reviews(apps, min_reviews).select(
        "app", "rating", "reviews"
    )
    top_app = top_row(candidates, ["rating", "reviews"]).toDF(
        "best_paid_app", "best_paid_rating", "best_paid_reviews"
    )
    *metric_columns, corr_column = totals.columns
    return combine_single_rows(totals, top_category, top_app).select(
        *metric_columns, *top_category.columns, *top_app.columns, corr_column
    )


def listing_file_insights(spark: SparkSession, source: str) -> DataFrame:
    """Clean the listings CSV at ``source`` and return one row of insights."""
    return compute_insights(clean_listings(read_listing_file(spark, source)))


def format_insights(insights: DataFrame) -> DataFrame:
    """Format the output of :func:`compute_insights` for display and unpivot it into ``finding`` and ``text``."""
    formatters = {
        "total_apps": format_count,
        "total_installs": format_count,
        "free_share_apps": format_percent,
        "free_share_installs": format_percent,
        "avg_rating_free": format_amount,
        "avg_rating_paid": format_amount,
        "top_category_installs": format_count,
        "best_paid_rating": format_amount,
        "best_paid_reviews": format_count,
        "corr_price_rating": format_amount,
    }
    formatted = insights.withColumns(
        {name: fmt(name) for name, fmt in formatters.items()}
    ).fillna(NOT_AVAILABLE)
    return formatted.unpivot([], formatted.columns, "finding", "text")


def _summarize_by(apps: DataFrame, key: str, count_column: str) -> DataFrame:
    return apps.groupBy(key).agg(
        count("*").alias(count_column),
        F.sum(_installs_as_decimal()).alias("total_installs"),
        avg("rating").alias("avg_rating"),
    )


def _filter_paid_with_min_reviews(apps: DataFrame, min_reviews: int) -> DataFrame:
    return apps.filter(_is_app_type("Paid") & (col("reviews") >= min_reviews))


def _is_app_type(app_type: str) -> Column:
    return col("app_type") == app_type


def _installs_as_decimal() -> Column:
    """Cast ``installs`` to decimal so that sums stay exact beyond the 64-bit integer range."""
    return col("installs").cast("decimal(20,0)")


def _installs_as_double(summary: DataFrame) -> DataFrame:
    return summary.withColumn("total_installs", col("total_installs").cast("double"))
