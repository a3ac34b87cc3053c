"""Test helpers for building small tables and comparing results."""

import math
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.queries import sql_parts
from shoptrail.queries.index import all_queries, get_reference_sql
from shoptrail.sources.tables import INPUT_TABLES
from tests.plan_rules import assert_scalable_plan


def arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def _order(row):
    """Return a sort key with exact-valued columns first, so float rounding cannot misalign rows."""
    exact_key = [
        (0, "") if v is None or isinstance(v, (float, list)) else (1, v) for v in row
    ]
    return exact_key, repr(row)


def list_shuffle_files(spark):
    """Return the names of a local Spark session's shuffle files."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def measure_peak_memory_mb(action):
    """Return the peak memory, in MB, allocated by Python and NumPy while ``action`` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames, Arrow tables or lists of tuples are equal as multisets of rows."""
    actual, expected = (
        (
            sorted(rows, key=_order)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``statement``."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def check_query(spark, query_name: str, data_dir: str) -> None:
    """Assert that a built-in query has a scalable plan and matches its DuckDB reference SQL."""
    query = all_queries()[query_name]
    result_df = query(spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)


def ratings_with_split(data_dir: str) -> list[tuple]:
    """Return (visitor, item, rating, split) rows computed from the clicks by DuckDB."""
    return collect_sorted_rows(
        run_sql(f"WITH {sql_parts.SPLIT} SELECT * FROM labelled", data_dir)
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_landed_bytes(path: Path) -> bytes:
    """Read a file from the raw zone or the data lake by concatenating its part files."""
    return b"".join(map(Path.read_bytes, sorted(path.iterdir())))


@contextmanager
def run_ahead(request, check):
    """Run ``check`` concurrently for the parameters of all selected tests using the requesting fixture.

    A single small Spark job leaves most cores idle, so this saves most of the wall time. Each test
    calls the yielded function with its own parameters to wait for its check and re-raise any failure.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            check, **item.callspec.params
        )
        for item in selected_tests
    }
    try:
        yield lambda **parameters: futures[frozenset(parameters.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
