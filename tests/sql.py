"""Helpers for running the jobs' reference SQL in DuckDB and comparing results."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trug.registry import all_jobs
from trug.sources.tables import SCHEMAS


def load_sql_statements() -> dict[str, str]:
    """Load each job's ``<JOB>_SQL`` constant from its sibling ``*_sql`` module, if defined."""
    statements = {}
    for name, job in all_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module):
            statements[name] = getattr(
                importlib.import_module(module), f"{name.upper()}_SQL", None
            )
    return {name: statement for name, statement in statements.items() if statement}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per input table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return conn


def assert_matches(
    result_df: DataFrame, expected_relation: duckdb.DuckDBPyRelation
) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = expected_relation.to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
    return actual.num_rows


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing floating-point error from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert all(map(_is_close, got, wanted)), f"{tuple(got)} != {tuple(wanted)}"
    assert len(actual) == len(expected)


def _row_sort_key(row) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
