"""Helpers for building small test tables and comparing results. All test data is synthetic."""

import json
import math
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from basisbook.functions.amounts import AMOUNT_TYPE
from basisbook.queries import sql
from basisbook.sources.tables import DATE, TIMESTAMP, TableSpec

_STRING_PARSERS = {
    AMOUNT_TYPE: Decimal,
    TIMESTAMP: datetime.fromisoformat,
    DATE: date.fromisoformat,
}


def make_typed_row(spec: TableSpec, row: dict) -> dict:
    """Fill missing columns with None and parse amounts, timestamps and dates given as strings."""
    assert set(row) <= set(spec.columns)
    typed_row = dict.fromkeys(spec.columns) | row
    for name, data_type in spec.columns.items():
        if typed_row[name] is not None and data_type in _STRING_PARSERS:
            typed_row[name] = _STRING_PARSERS[data_type](str(typed_row[name]))
    return typed_row


def make_arrow_table(spec: TableSpec, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of values for the leading columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        [make_typed_row(spec, row) for row in records], to_arrow_schema(spec.schema)
    )


def frame(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from `rows` using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_rows(path: Path, spec: TableSpec, rows: Iterable[dict | tuple]) -> None:
    """Write `rows` to a Parquet file using `make_arrow_table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)


def make_transaction(
    timestamp, got: tuple = (), gave: tuple = (), account: int = 1, **overrides
) -> dict:
    """Build a ledger row; `got` (received) and `gave` (sent) are (quantity, currency, cost basis)."""
    fields = ("quantity", "currency", "cost_basis")
    received = {f"received_{name}": value for name, value in zip(fields, got)}
    sent = {f"sent_{name}": value for name, value in zip(fields, gave)}
    return {"account_id": account, "date": timestamp, **received, **sent, **overrides}


def make_response(
    response_id: int, body, fetched_at="2025-06-30 08:00", status=200, **overrides
) -> dict:
    """Build a response log row, JSON-encoding `body` unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    response_fields = {
        "fetched_at": fetched_at,
        "http_status": status,
        "payload": payload,
    }
    return {"response_id": response_id, **response_fields, **overrides}


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, selecting only `columns` if given."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def run_sql_query(name: str, data_dir: Path) -> list[dict]:
    """Run the named query's SQL against the Parquet files in `data_dir`."""
    return run_sql_statement(sql.load_sql(name), data_dir)


def run_sql_statement(statement: str, data_dir: Path) -> list[dict]:
    """Run a statement in DuckDB with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, using a tolerance only where either value is a float."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    all_rows = actual + expected
    float_columns = {
        name
        for row in all_rows
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key([row[name] for name in sort_columns])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = [
            name
            for name in sort_columns
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


# These columns are differences of larger numbers, so they need an absolute tolerance near zero.
_DOLLAR_DIFFERENCES = (
    "gain",
    "loss",
    "difference",
    "effect",
    "unrealized_return",
    "adjustment",
)
_RATE_DIFFERENCES = (
    "total_return",
    "drawdown",
    "volatility",
    "volatility_30d",
    "alpha",
    "beta",
)
_STATISTICS = ("r_squared", "correlation", "value_at_risk", "shortfall")


def _values_match(column: str, got, expected) -> bool:
    if None in (got, expected) or not (
        isinstance(got, float) or isinstance(expected, float)
    ):
        return got == expected
    abs_tol = 0.0
    if column.endswith(_DOLLAR_DIFFERENCES):
        abs_tol = 1e-7
    elif column.endswith(_RATE_DIFFERENCES + _STATISTICS):
        abs_tol = 1e-11
    return math.isclose(got, expected, rel_tol=1e-10, abs_tol=abs_tol)


def _sort_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]
