import statistics

import pytest

from ledgerwind.operators.summaries import (
    safe_corr,
    add_share_of_total,
    combine_single_rows,
)
from ledgerwind.values import create_dataframe
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1, 2), (2, 1), (4, 9), (99, None)],
            pytest.approx(statistics.correlation([1, 2, 4], [2, 1, 9])),
        ),
        ([(1, 2), (2, 4), (None, 6)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (5, None)], None),
    ],
)
def test_correlation_requires_three_non_null_pairs_and_nonzero_variance(
    spark, pairs, expected
):
    assert (
        create_dataframe(spark, pairs, "x double, y double")
        .agg(safe_corr("x", "y"))
        .first()[0]
        == expected
    )


def test_share_of_total_divides_by_one_when_total_is_zero(spark):
    groups_df = create_dataframe(spark, [(1, 2), (3, -2)], "apps int, installs int")
    shares_df = add_share_of_total(
        groups_df, app_share="apps", install_share="installs"
    )
    assert collect_rows(shares_df) == [(1, 2, 0.25, 2.0), (3, -2, 0.75, -2.0)]


def test_combine_single_rows_returns_nulls_for_empty_input(spark):
    assert collect_rows(
        combine_single_rows(
            spark.range(7, 8).toDF("total"), spark.range(0).toDF("best")
        )
    ) == [(7, None)]
