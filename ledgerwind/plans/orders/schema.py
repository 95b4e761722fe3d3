"""The order schema: table definitions, source column mappings and static lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from ledgerwind.sources.catalog import read_table
from ledgerwind.values import create_dataframe

NAME_LENGTH = 100
PRICE_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(12, 2)

TABLES = {
    "customers": "customer_id bigint, name string",
    "products": "product_id bigint, name string, base_price decimal(10,2)",
    "orders": """
        order_id bigint, customer_id bigint, sale_date timestamp_ntz, method_key string, channel_key string,
        total_amount decimal(12,2)""",
    "order_lines": """
        order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), line_total decimal(12,2)""",
}

# Target table -> (source table, {source column: target column}).
SOURCES = {
    "customers": ("customer", {"c_custkey": "customer_id", "c_name": "name"}),
    "products": (
        "part",
        {"p_partkey": "product_id", "p_name": "name", "p_retailprice": "base_price"},
    ),
    "orders": (
        "orders",
        {
            "o_orderkey": "order_id",
            "o_custkey": "customer_id",
            "o_orderdate": "sale_date",
            "o_orderstatus": "method_key",
            "o_orderpriority": "channel_key",
            "o_totalprice": "total_amount",
        },
    ),
    "order_lines": (
        "lineitem",
        {
            "l_orderkey": "order_id",
            "l_partkey": "product_id",
            "l_quantity": "quantity",
            "l_extendedprice": "unit_price",
        },
    ),
}

# Sales channel and payment method names, keyed by an order's channel_key and method_key.
CHANNELS = {
    "1-URGENT": "Online Store",
    "2-HIGH": "Retail Outlet",
    "3-MEDIUM": "Mobile App",
    "4-NOT SPECIFIED": "Wholesale",
    "5-LOW": "Partner Store",
    "6-NONE": "Mail Order",
}
PAYMENT_METHODS = {
    "F": "Credit Card",
    "O": "Debit Card",
    "P": "UPI",
    "C": "Cash",
    "N": "Net Banking",
}


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the unvalidated source rows for one of ``TABLES`` and rename the columns to match its schema."""
    source_table, column_mapping = SOURCES[table]
    return (
        read_table(spark, source_dir, source_table)
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def channels(spark: SparkSession) -> DataFrame:
    """Return the sales channel lookup table."""
    return create_dataframe(
        spark, CHANNELS.items(), "channel_key string, channel_name string"
    )


def payment_methods(spark: SparkSession) -> DataFrame:
    """Return the payment method lookup table."""
    return create_dataframe(
        spark, PAYMENT_METHODS.items(), "method_key string, method_name string"
    )
