from datetime import date, timedelta

from pyspark.sql.functions import udf

from ledgerwind.operators.series import time_split
from tests.support import collect_rows


def test_time_split_computes_cutoff_once_across_actions(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("date")
    def to_date_with_counter(day_offset):
        udf_calls.add(1)
        return date(2025, 1, 1) + timedelta(days=day_offset)

    split_df = time_split(
        spark.range(0, 10, 1, 2).select(to_date_with_counter("id").alias("day")),
        "day",
        3,
    )
    for _ in range(2):
        counts_df = split_df.groupBy("split", "cutoff_date").count()
        assert collect_rows(counts_df) == [
            ("test", date(2025, 1, 7), 3),
            ("train", date(2025, 1, 7), 7),
        ]
    assert udf_calls.value == 10 + 2 * 10
