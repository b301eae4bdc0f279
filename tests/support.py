"""Helpers for writing small test tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.definitions import get_reference_sql
from tallyweir.sources.tables import SCHEMAS

MONDAY = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    """Return a timestamp offset from `MONDAY`, the first Monday in the test data."""
    return MONDAY + timedelta(**offset)


def to_arrow_schema(schema: str) -> pa.Schema:
    fields = (field.split() for field in schema.split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


def make_df(spark, schema: str, rows):
    """Create a DataFrame from the tuples in `rows`."""
    arrow_schema = to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the schema of table `name`. Missing columns are set to null."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def add_file(data_dir: Path, name: str, rows: list[dict]) -> Path:
    """Add a Parquet file to the directory of table `name` and return the file's path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    write_table(path, name, rows)
    return path


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df, expected) -> None:
    """Assert that the rows of `df` equal `expected`, ignoring order and with a float tolerance."""

    def get_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(map(tuple, df.collect()), key=get_sort_key)
    expected = sorted(map(tuple, expected), key=get_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_matches_reference_sql(df, job, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the reference SQL for `job`."""
    expected = run_sql(data_dir, get_reference_sql(job))
    schema = df.limit(0).toArrow().schema
    assert (
        schema.names == expected.schema.names
    ), f"{schema.names} are not {expected.schema.names}"
    assert (
        schema.types == expected.schema.types
    ), f"{schema.types} are not {expected.schema.types}"
    assert_rows(df, to_tuples(expected))


def get_final_plan(df) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
