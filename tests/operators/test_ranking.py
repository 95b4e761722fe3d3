import pytest
from pyspark.sql.functions import count

from ledgerwind.operators import ranking
from ledgerwind.values import create_dataframe
from tests.support import final_plan, collect_rows


@pytest.fixture
def reports(spark):
    rows = [(1, "a", 5.0), (2, "a", None), (3, None, 5.0), (4, None, 9.0)]
    return create_dataframe(spark, rows, "moment int, city string, value double")


def test_first_and_latest_per_key_return_whole_rows_including_nulls(reports):
    assert collect_rows(ranking.first_per_key(reports, ["city"], ["moment"])) == [
        (1, "a", 5.0),
        (3, None, 5.0),
    ]
    latest_df = ranking.latest_per_key(reports, ["city"], ["moment"], seen=count("*"))
    assert collect_rows(latest_df) == [(2, "a", None, 2), (4, None, 9.0, 2)]


def test_top_k_breaks_ties_on_remaining_columns_and_sorts_nulls_last(reports):
    top_df = ranking.top_k_rows(reports.select("city", "value"), ["value"], 10)
    assert collect_rows(top_df) == [
        (1, None, 9.0),
        (2, "a", 5.0),
        (3, None, 5.0),
        (4, "a", None),
    ]
    assert collect_rows(ranking.top_row(reports.limit(0), ["value"])) == []


def test_rows_are_reduced_before_shuffle(reports):
    assert "partial_max_by" in final_plan(
        ranking.latest_per_key(reports, ["city"], ["moment"])
    )
    assert "TakeOrderedAndProject" in final_plan(
        ranking.top_k_rows(reports, ["value"], 2)
    )
    assert "1, Partial" in final_plan(
        ranking.last_n_per_key(reports, ["city"], "moment", 1)
    )
