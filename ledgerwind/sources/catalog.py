"""Source table schemas. Each table is stored as ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "customer_file": "customer_id bigint, name string, email string, age double, city string",
    "employee_file": """
        emp_id bigint, name string, email string, joining_date string, department string, salary double""",
    "customer": "c_custkey bigint, c_name string",
    "part": "p_partkey bigint, p_name string, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "store_sales": """
        line_id bigint, sale_id bigint, customer_id bigint, product_id bigint, store_code int,
        quantity double, price double, sold_at string""",
    "staff": """
        employee_id bigint, first_name string, last_name string, email string, hire_date date,
        role_code int, department_code int""",
    "staff_changes": """
        change_id bigint, change_type string, employee_id bigint, first_name string, last_name string,
        email string, hire_date date, role_code int, department_code int""",
    "hospital_requests": "request_id bigint, request_type string, payload string",
    "ride_trips": """
        trip_id string, pickup_time timestamp, drop_time timestamp, pickup_location string,
        drop_location string, city string, fare_amount double, payment_type string""",
    "app_listings": """
        app string, category string, rating string, reviews string, app_size string, installs string,
        app_type string, price string, content_rating string, genres string, last_updated string,
        current_ver string, android_ver string""",
    "city_file": """
        line_id bigint, source_file string, country string, accent_city string, population string,
        latitude string, longitude string""",
    "weather_responses": """
        response_id bigint, fetched_at timestamp, lookup_by string, city string, city_id bigint,
        latitude double, longitude double, http_status int, body string""",
    "retail_sales": "sale_date date, store_id string, sku string, qty int, unit_price double, promo int",
    "retail_inventory": "snapshot_date date, store_id string, sku string, on_hand int",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path to a source table."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
