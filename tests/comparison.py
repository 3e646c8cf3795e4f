"""Helpers for comparing Spark and DuckDB results on the same data directory."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from firmlake.plans import discover_queries


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: Path
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the query ``name`` for each selected test that uses the calling fixture.

    A small query leaves most cores idle, so queries run concurrently and each test awaits its own.
    """
    queries = discover_queries()
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        with_session = inheritable_thread_target(spark)
        yield {name: pool.submit(with_session(run_query), name) for name in names}
        pool.shutdown(cancel_futures=True)


def run_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for doubles."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual_table) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual_table)
    expected_rows = _to_row_multiset(expected.select(actual_table.column_names))
    extra = sorted(
        (actual_rows - expected_rows).elements(), key=_row_key_without_doubles
    )
    missing = sorted(
        (expected_rows - actual_rows).elements(), key=_row_key_without_doubles
    )
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def _row_key_without_doubles(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
