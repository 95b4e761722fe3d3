"""Revenue reports over the order schema. All monetary values are decimals, so sums are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, trunc, try_divide, zeroifnull

from ledgerwind.functions.dates import period_label
from ledgerwind.operators.joins import size_aware_join


def order_subtotals(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by month, channel and payment method for reuse across reports.

    The result keeps the order column names, so the revenue reports accept either orders or subtotals. It adds two
    counts: ``orders`` (all orders) and ``priced_orders`` (orders with a non-null total).
    """
    return orders.groupBy(
        _sale_month().alias("sale_date"), "channel_key", "method_key"
    ).agg(
        F.sum("total_amount").alias("total_amount"),
        F.count("*").alias("orders"),
        F.count("total_amount").alias("priced_orders"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return total revenue per calendar month, oldest first. Undated orders sort first, under a null month."""
    return _aggregate_by_month(
        orders, F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue")
    )


def monthly_avg_order_value(orders: DataFrame, subtotals: bool = False) -> DataFrame:
    """Return the average order total per calendar month, sorted like :func:`monthly_revenue`.

    Set ``subtotals`` when ``orders`` is the output of :func:`order_subtotals`.
    """
    mean = (
        _decimal_mean(F.sum("total_amount"), F.sum("priced_orders"))
        if subtotals
        else avg("total_amount")
    )
    return _aggregate_by_month(orders, mean.alias("avg_order_value"))


def revenue_by_name(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return revenue per name in a (key, name) lookup table. Unmatched keys on either side are dropped."""
    key_column, name_column = lookup.columns
    totals = orders.groupBy(key_column).agg(F.sum("total_amount").alias("revenue"))
    return (
        totals.join(lookup, key_column)
        .groupBy(name_column)
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def price_deviation(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the unit price minus the base price for each order line with a matching product."""
    return size_aware_join(order_lines, products, ["product_id"], "inner").select(
        "order_id",
        "product_id",
        col("name").alias("product_name"),
        "unit_price",
        "base_price",
        (col("unit_price") - col("base_price")).alias("deviation"),
    )


def compute_report_metrics(
    subtotals: DataFrame, deviations: DataFrame, channels: DataFrame, methods: DataFrame
) -> DataFrame:
    """Compute count, sum and mean of order totals by month, channel and payment method, and of deviations by product.

    ``subtotals`` is the output of :func:`order_subtotals`.
    """

    def label_rows(
        df: DataFrame, report: str, label: Column, *columns: str
    ) -> DataFrame:
        return df.select(lit(report).alias("report"), label.alias("label"), *columns)

    def aggregate_metrics(
        df: DataFrame, row_count: Column, total: Column, non_null_count: Column
    ) -> DataFrame:
        return df.groupBy("report", "label").agg(
            row_count.alias("row_count"),
            total.cast("decimal(38,2)").alias("amount"),
            _decimal_mean(total, non_null_count).alias("mean_amount"),
        )

    measures = "orders", "total_amount", "priced_orders"
    orders = (
        label_rows(subtotals, "month", period_label("sale_date", "month"), *measures)
        .union(
            label_rows(
                subtotals.join(channels, "channel_key"),
                "channel",
                col("channel_name"),
                *measures
            )
        )
        .union(
            label_rows(
                subtotals.join(methods, "method_key"),
                "payment_method",
                col("method_name"),
                *measures
            )
        )
    )
    lines = label_rows(deviations, "price_deviation", col("product_name"), "deviation")
    order_metrics = aggregate_metrics(
        orders,
        zeroifnull(F.sum("orders")),
        F.sum("total_amount"),
        F.sum("priced_orders"),
    )
    return order_metrics.union(
        aggregate_metrics(lines, F.count("*"), F.sum("deviation"), F.count("deviation"))
    )


def _decimal_mean(total: Column, count: Column) -> Column:
    """Compute a mean that matches ``avg``. With a 38-digit dividend, Spark rounds only once (half up, scale 6)."""
    return try_divide(total.cast("decimal(38,2)"), count).cast("decimal(16,6)")


def _sale_month() -> Column:
    return trunc(col("sale_date").cast("date"), "month")


def _aggregate_by_month(orders: DataFrame, measure: Column) -> DataFrame:
    monthly = orders.groupBy(_sale_month().alias("month")).agg(measure)
    return monthly.orderBy("month").withColumn("month", period_label("month", "month"))
