"""Fixtures for testing reports on small synthetic datasets against hand-computed results."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerwind.functions.columns import as_schema
from ledgerwind.sources.catalog import SCHEMAS, table_path
from tests.support import collect_rows


@pytest.fixture
def report(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on named source tables and collects its rows. Omitted columns are null."""

    def run_query(
        query: Callable, ordered: bool = False, **tables: Sequence[dict]
    ) -> list[tuple]:
        source_dir = str(tmp_path_factory.mktemp("report"))
        for name, rows in tables.items():
            schema = to_arrow_schema(as_schema(SCHEMAS[name]))
            assert all(set(row) <= set(schema.names) for row in rows)
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_path(source_dir, name)
            )
        return collect_rows(query(spark, source_dir), ordered)

    return run_query
