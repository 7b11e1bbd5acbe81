"""Helpers that write small input tables and compare results."""

import datetime
import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gradestar.cli import JOBS
from gradestar.crosscheck import build_crosscheck_sql
from gradestar.sinks.store import Release
from gradestar.sources import tables

INPUT_TABLES = (
    tables.RATING_SHEET,
    tables.CONTINENT_LOOKUP,
    tables.SHEET_ROWS,
    tables.RATING_WORKBOOKS,
    tables.LOOKUP_WORKBOOKS,
    tables.PUBLISHER_PAGES,
    tables.QUESTION_REQUESTS,
    tables.MODEL_REPLIES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

at = datetime.datetime.fromisoformat


def get_input_table_jobs() -> list[Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are `spark` and `data_dir`."""

    def get_required_params(job: Callable) -> list[str]:
        parameters = inspect.signature(job).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return [job for job in JOBS if get_required_params(job) == ["spark", "data_dir"]]


def write_table(
    data_dir: Path | str, table: tables.Table, rows: Iterable[dict | tuple], without=()
) -> None:
    """Append one Parquet file to a table. Rows are dicts, or tuples in column order; missing values are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in table.columns.items()
            if name not in without
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def read_table(data_dir: Path | str, table: tables.Table) -> list[dict]:
    return pq.read_table(table.path(str(data_dir))).to_pylist()


def make_report_row(
    row_ord: int,
    country: str | None,
    date: str | None,
    received: str = "2020-01-01",
    **cells,
) -> dict:
    """Build one row of the wide-format rating sheet."""
    return {
        "row_ord": row_ord,
        "jurisdiction": country,
        "report_date": date,
        "received_at": at(received),
        **cells,
    }


def run_reference_query(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    return run_sql(build_crosscheck_sql(query_name), data_dir)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query on the tables in `data_dir`, treating missing tables as empty."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(table.path(str(data_dir)))
            empty_table = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
            ).empty_table()
            conn.register(
                table.name, pq.read_table(path) if path.exists() else empty_table
            )
        return pa.table(conn.sql(sql))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    """Assert that a DataFrame's column names, types and rows match the named cross-check query."""
    actual = actual_df.toArrow()
    expected = run_reference_query(query_name, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def levenshtein(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def get_rewritten_fraction(before: Release, after: Release, table: str) -> float:
    """Return the fraction of a table's directories that a later release rewrote."""
    old_dirs = set(before.folders(table))
    return len(old_dirs - set(after.folders(table))) / len(old_dirs)
