from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

from ledgerwind.plans.orders import queries as orders
from ledgerwind.plans.sales import queries as sales
from tests.support import named_rows, response

ORDERS = named_rows(
    "o_orderdate o_totalprice o_orderpriority o_orderstatus",
    (datetime(2025, 1, 1), 10.005, "1-URGENT", "F"),
    (datetime(2025, 1, 15), 0.0, "1-urgent", "O"),
    (datetime(2025, 1, 31, 23, 59, 59), -2.01, "1-URGENT", "O"),
    (datetime(2025, 1, 20), 1e10, "2-HIGH", "O"),
    (datetime(2025, 2, 1), nan, "2-HIGH", "P"),
    (None, 9_999_999_999.99, "5-LOW", None),
)


def test_monthly_revenue(report):
    assert report(orders.monthly_revenue, ordered=True, orders=ORDERS) == [
        (None, Decimal("9999999999.99")),
        ("2025-01", Decimal("8.00")),
        ("2025-02", None),
    ]


def test_monthly_average_includes_zero_and_negative_totals_and_excludes_overflow(
    report,
):
    assert report(orders.monthly_avg_order_value, ordered=True, orders=ORDERS) == [
        (None, Decimal("9999999999.99")),
        ("2025-01", Decimal("2.666667")),
        ("2025-02", None),
    ]


def test_revenue_by_channel_matches_keys_exactly(report):
    assert report(orders.revenue_by_channel, orders=ORDERS) == [
        ("Online Store", Decimal("8.00")),
        ("Partner Store", Decimal("9999999999.99")),
        ("Retail Outlet", None),
    ]


def test_revenue_by_payment_method(report):
    expected = [
        ("Credit Card", Decimal("10.01")),
        ("Debit Card", Decimal("-2.01")),
        ("UPI", None),
    ]
    assert report(orders.revenue_by_payment_method, orders=ORDERS) == expected


def test_price_deviation_keeps_duplicates_and_drops_unmatched_products(report):
    products = named_rows(
        "p_partkey p_name p_retailprice",
        (1, "pen", 2.005),
        (2, None, 1e8),
        (None, "ghost", 1.0),
    )
    line_items = named_rows(
        "l_orderkey l_partkey l_extendedprice",
        *[(7, 1, 1.5), (7, 1, 1.5), (8, 2, 99_999_999.99), (9, 3, 1.0), (9, None, 1.0)],
    )
    discounted_row = (7, 1, "pen", Decimal("1.50"), Decimal("2.01"), Decimal("-0.51"))
    unpriced_row = (8, 2, None, Decimal("99999999.99"), None, None)
    assert report(orders.price_deviation, lineitem=line_items, part=products) == [
        discounted_row,
        discounted_row,
        unpriced_row,
    ]


def test_check_constraint_violations_at_boundary_values(report):
    sales_rows = named_rows(
        "line_id quantity price",
        *[
            (1, None, nan),
            (2, 0.0, 0.0),
            (3, 2.0**31 - 0.5, 99_999_999.99),
            (4, 2.0**31, 99_999_999.996),
        ],
        (5, 0.5, -inf),
    )
    assert report(sales.store_sales_check_violations, store_sales=sales_rows) == [
        (2, "quantity_positive"),
        (4, "price_bounds"),
        (4, "quantity_bounds"),
        (5, "price_bounds"),
        (5, "price_not_negative"),
    ]


def test_daily_sales_join_latest_complete_weather_per_day(report):
    def make_payload(temperature, humidity=50):
        return {
            "main": {"temp": temperature, "humidity": humidity},
            "weather": [{"description": "haze"}],
        }

    sales_rows = named_rows(
        "line_id sale_id store_code quantity price sold_at",
        (1, 1, 1, 0.0, 9.0, "2025-06-01 10:00:00"),
        (2, 1, 1, 2.0, 3.0, "2025-06-01 10:00:00"),
        (3, 1, 2, 7.0, 7.0, "2025-06-01 10:00:00"),
        (4, 2, None, 0.5, 3.0, "2025-06-01 23:59:59"),
        (5, 3, 2, 1.0, 4.0, "2025-06-02 00:00:00"),
        (6, 4, 2, 1.0, 4.0, "2025-06-31 00:00:00"),
        (7, None, 2, 1.0, 4.0, "2025-06-02 00:00:00"),
    )
    responses = [
        response(1, "name", "Orvenna", make_payload(11), hour=22),
        response(2, "name", "Orvenna", make_payload(12), hour=22),
        response(3, "name", "Orvenna", make_payload(13, humidity=None), hour=23),
        response(4, "name", "Orvenna", make_payload(14), hour=24),
        response(5, "name", "taldrith", make_payload(15), hour=24),
    ]
    assert report(
        sales.daily_sales_with_weather,
        store_sales=sales_rows,
        weather_responses=responses,
    ) == [
        (date(2025, 6, 1), "Orvenna", 2, 7.5, 12.0, 50, "haze"),
        (date(2025, 6, 2), "Taldrith", 1, 4.0, None, None, None),
    ]
