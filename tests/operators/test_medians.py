import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.operators.medians import approximate_median, exact_median
from ledgerwind.values import create_dataframe
from tests.awkward_tables import INFINITY, NAN

RNG = random.Random(5)
SAMPLES = {
    "one value": [4.0],
    "middle two averaged": [55000.0, 60000.0, 65000.0, 72000.0],
    "around zero": [-2.0, -0.0, 0.0, 1e-320, 3.0, 3.0],
    "infinite middle": [1.0, INFINITY, INFINITY],
    "infinite ends": [-INFINITY, 1.0, 2.0, INFINITY],
    "one hot value": [7.25] * 2000 + [RNG.uniform(7, 8) for _ in range(4000)],
    "neighbouring doubles": [1 + n * 2**-52 for n in range(3000)]
    + [1.000001, 1.00000000001, 1.01, 0.99],
    "all magnitudes": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(3001)
    ],
}


def make_values_df(spark, values):
    return create_dataframe(
        spark, [(value,) for value in [*values, None, NAN]], "value double"
    )


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_median_matches_statistics_median(spark, name):
    assert exact_median(
        make_values_df(spark, SAMPLES[name]), "value"
    ) == statistics.median(SAMPLES[name])


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.floats(100, 101) | st.integers(-3, 200).map(float), min_size=1, max_size=60
    )
)
def test_exact_median_on_generated_values(spark, values):
    assert exact_median(make_values_df(spark, values), "value") == statistics.median(
        values
    )


@pytest.mark.parametrize("median", [exact_median, approximate_median])
def test_median_is_none_when_all_values_are_null_or_nan(spark, median):
    assert median(make_values_df(spark, []), "value") is None


@pytest.mark.parametrize("size", [1, 2, 3, 999, 200_001])
def test_approximate_median_is_within_rank_tolerance(spark, size):
    median = approximate_median(spark.range(size, numPartitions=5), "id")
    assert max(median, size - 1 - median) <= 0.501 * size
