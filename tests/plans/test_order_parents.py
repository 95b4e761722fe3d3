import pytest

from ledgerwind.plans.orders import load
from tests.support import count_shuffled_rows


@pytest.fixture
def products(spark, configure, monkeypatch):
    """Return a parent table that is too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(load, "MAX_BROADCAST_ROWS", 5)
    return spark.range(20).toDF("product_id")


def test_child_rows_are_not_shuffled_when_few_parent_keys_are_missing(spark, products):
    lines_df = spark.range(0, 5000, 1, 2).selectExpr("id", "id % 22 AS product_id")
    assert (
        count_shuffled_rows(
            spark, lambda: load.flag_parents(lines_df, product=products).collect()
        )
        < 500
    )


@pytest.mark.parametrize("missing", [0, 2, 30])
def test_flags_foreign_key_matches_regardless_of_missing_key_count(
    spark, products, missing
):
    lines_df = spark.range(100).selectExpr(
        "id", f"IF(id = 0, NULL, id % {20 + missing}) AS product_id"
    )
    flagged_rows = load.flag_parents(lines_df, product=products).orderBy("id").collect()
    assert [row.product_found for row in flagged_rows] == [
        n > 0 and n % (20 + missing) < 20 for n in range(100)
    ]
