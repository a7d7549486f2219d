"""Helpers for building test data and comparing results."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import schemas

INPUT_SCHEMAS = {
    "processed_events": schemas.SILVER_EVENT_SCHEMA,
    "raw_events": schemas.DELIVERY_SCHEMA,
    "landing_lines": schemas.LANDING_LINE_SCHEMA,
    "stored_sessions": schemas.KEYED_SESSION_SCHEMA,
    "stored_daily_metrics": schemas.DAILY_METRICS_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
}

_SPARK_TYPES = {"INTEGER": "int", "TIMESTAMP": "timestamp_ntz", "VARCHAR": "string"}

_event_id_counter = itertools.count()


def at(text, seconds=0):
    """Parse ``MM-DD HH:MM[:SS]`` as a datetime in 2025 and add an offset in seconds."""
    return datetime.fromisoformat(f"2025-{text}") + timedelta(seconds=seconds)


def make_event(user, event_time, kind="page_view", page="/home", **fields):
    """Build an event that fits both the silver and delivery schemas, with no ingestion delay."""
    event_time = at(event_time) if isinstance(event_time, str) else event_time
    return {
        "event_id": f"e{next(_event_id_counter):07d}",
        "user_id": user,
        "session_id": None,
        "event_type": kind,
        "page_url": page,
        "timestamp": f"{event_time.isoformat()}Z" if event_time else "no clock",
        "event_ts": event_time,
        "dt": event_time and event_time.date(),
        "hour": event_time and f"{event_time:%H}",
        "landed_at": event_time or at("03-01 00:00"),
        **fields,
    }


def make_visit(user, start, pages, buys=False):
    """Build page views one second apart, followed by a purchase if ``buys`` is true."""
    events = [make_event(user, at(start, n), page=page) for n, page in enumerate(pages)]
    return events + [make_event(user, at(start, len(pages)), "purchase")] * buys


def make_arrow_table(records, schema):
    """Build an Arrow table from dictionaries, keeping only the columns in the schema."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(spark, records, schema=schemas.SILVER_EVENT_SCHEMA):
    """Build a DataFrame from a list of dictionaries."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_inputs(input_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def read_input(input_dir, name="processed_events"):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def query_duckdb(input_dir, sql):
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def rows(result):
    """Convert a DataFrame or an iterable of rows to a deterministically sorted list of tuples."""

    def sort_key(row):
        return [
            (v is None, f"{v:.7e}" if isinstance(v, float) else str(v)) for v in row
        ]

    if isinstance(result, DataFrame):
        result = zip(*[column.to_pylist() for column in result.toArrow().columns])
    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert rows(actual) == [tuple(map(approx_if_float, row)) for row in rows(expected)]


def assert_matches_sql(df, input_dir, sql):
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result."""
    columns, expected = query_duckdb(input_dir, sql)
    assert df.dtypes == columns
    assert_same_rows(df, expected)


def data_files(path):
    """Return relative paths of the data files visible to readers. Each write uses new names."""
    names = {str(file.relative_to(path)) for file in Path(path).rglob("part-*.parquet")}
    return {name for name in names if "/_" not in f"/{name}"}


def find_rewritten_partitions(path, files_before):
    """Return the partitions whose data files differ from ``files_before``."""
    return {str(Path(name).parent) for name in data_files(path) ^ files_before}


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
