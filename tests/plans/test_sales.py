from ledgerwind.plans.sales import queries, with_weather
from ledgerwind.sources.csv import read_csv_strings
from tests.support import response, collect_rows, write_source

HEADER = "sale_id,customer_id,product_id,store_code,quantity,price,sold_at\n"
NOON = "2025-06-01 12:00:00"


def test_sales_load_is_idempotent_and_insert_only(spark, tmp_path):
    responses = [
        response(1, "name", "Orvenna", {"main": {"temp": 21.5, "humidity": 40}}),
        response(2, "name", "Taldrith", {"main": {"temp": 9, "humidity": 90}}),
        response(3, "name", "Taldrith", {}, status=502),
    ]
    weather_log = write_source(spark, "weather_responses", responses, tmp_path / "log")
    source = tmp_path / "sales.csv"
    target = str(tmp_path / "target")
    first_batch = f"1,1,1,9,,,{NOON}\n1,1,1,1,5,30,{NOON}\n2,1,1,2,2.9,10,{NOON}\n3,,1,1,1,20,{NOON}\n4,1,1,1,1,-4,{NOON}\n"
    for batch in (
        first_batch,
        first_batch,
        f"2,7,7,1,7,7,{NOON}\n5,1,1,1,1,8,{NOON}\n5,1,1,1,1,8,{NOON}\n6,1,1,1,1,8,noon\n",
    ):
        source.write_text(HEADER + batch)
        loaded_df = with_weather.load_sales_file(
            spark, str(source), weather_log, target
        )

    assert collect_rows(
        loaded_df.select("sale_id", "quantity", "price", "temperature")
    ) == [
        (1, 1, 15.0, 21.5),
        (2, 2, 10.0, None),
        (5, 1, 8.0, 21.5),
    ]
    quarantined_df = (
        with_weather.quarantine_table(spark, target).read().select("sale_id", "reason")
    )
    assert collect_rows(quarantined_df) == [(3, "no_customer_id"), (6, "bad_time")]
    assert read_csv_strings(spark, f"{target}/cleaned").count() == 3


def test_imputes_missing_prices_with_single_approximate_median(spark, tables):
    rows = queries.store_sales_approx_median_fill(spark, tables).collect()
    known_prices = [row.known_price for row in rows if row.known_price is not None]
    [imputed_price] = {row.price for row in rows if row.was_filled}
    assert known_prices == [row.price for row in rows if not row.was_filled]
    assert max(
        sum(price < imputed_price for price in known_prices),
        sum(price > imputed_price for price in known_prices),
    ) <= 0.501 * len(known_prices)
