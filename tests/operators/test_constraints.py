import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from ledgerwind.operators import constraints
from ledgerwind.values import create_dataframe
from tests.awkward_tables import NAN
from tests.support import collect_rows


@pytest.fixture
def products(spark):
    rows = [
        (1, "😀😀", 999.994, 7),
        (2, None, -999.995, 7),
        (3, "abc", NAN, None),
        (4, "", None, None),
    ]
    return create_dataframe(spark, rows, "id int, name string, price double, maker int")


@pytest.fixture
def rules(spark):
    return [
        constraints.check_not_null("name"),
        constraints.check_length("name", 2),
        constraints.check_type_bounds("price", DecimalType(5, 2)),
        constraints.check_predicate("price", col("price") > 0),
    ]


def test_reports_all_violations_and_null_passes_check_constraint(products, rules):
    assert collect_rows(
        constraints.find_violations(products, rules).select("id", "column_name", "rule")
    ) == [
        (2, "name", "not_null"),
        (2, "price", "bounds"),
        (2, "price", "check"),
        (3, "name", "bounds"),
        (3, "price", "bounds"),
    ]


def test_first_violated_rule_respects_rule_order(products, rules):
    result_df = products.select("id", constraints.first_violated_rule(rules))
    assert collect_rows(result_df) == [
        (1, None),
        (2, "not_null"),
        (3, "bounds"),
        (4, None),
    ]


def test_null_keys_violate_uniqueness_only_when_nulls_not_distinct(products):
    assert constraints.check_unique(products, ["maker"]).count() == 2
    assert (
        constraints.check_unique(products, ["maker"], nulls_distinct=False).count() == 4
    )


def test_foreign_key_checks_detect_restricted_deletes_and_orphans(spark, products):
    makers = create_dataframe(spark, [(7,), (8,)], "maker int")
    assert collect_rows(
        constraints.check_delete_restrict(makers, products, ["maker"])
    ) == [(7, 2, True), (8, 0, False)]
    orphans = constraints.check_foreign_key(
        products, makers.filter("maker = 8"), ["maker"]
    )
    assert collect_rows(orphans.select("id")) == [(1,), (2,)]
