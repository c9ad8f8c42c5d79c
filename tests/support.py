"""Test helpers for building small tables and comparing results."""

import hashlib
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelgraph.operators.enrichment import Responder
from labelgraph.schemas import TABLES

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def clean(name):
    return re.sub("[^a-z0-9 ]", "", (name or "").lower()).strip()


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts, or from tuples that may omit trailing columns."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_df(spark, schema, *rows):
    """Build a DataFrame from tuples, or from scalars for a single-column schema."""
    schema = StructType.fromDDL(schema)
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else [row]))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_parquet_file(folder, name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name in TABLES:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_ok_log_rows(*answers):
    """Build successful reply log rows from `(task, request, response)` triples."""
    return [
        (i, task, request, "ok", response, NEW_YEAR)
        for i, (task, request, response) in enumerate(answers)
    ]


def recorded(spark, *answers):
    return Responder(table(spark, "replies", *make_ok_log_rows(*answers)))


def run_sql(folder, query, **overrides):
    """Run a DuckDB query over the tables in `folder`, optionally overriding some with row lists."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in TABLES:
            table_path = f"{folder}/{name}.parquet"
            connection.register(
                name,
                (
                    make_arrow_table(name, overrides[name])
                    if name in overrides
                    else pq.read_table(table_path)
                ),
            )
        return connection.sql(query).to_arrow_table()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def collect_as_dicts(df):
    return df.toArrow().to_pylist()


def to_row_multiset(rows):
    """Convert a DataFrame, Arrow table or list to a Counter of row tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_to_comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_counts = to_row_multiset(actual)
    expected_counts = to_row_multiset(expected)
    assert {
        "extra": list(actual_counts - expected_counts)[:5],
        "missing": list(expected_counts - actual_counts)[:5],
    } == {"extra": [], "missing": []}


def column(df, name):
    return df.select(name).toArrow()[0].to_pylist()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def computed_ahead(cases, compute):
    """Yield a future per case. Cases run concurrently, as jobs on small tables are mostly idle."""
    with ThreadPoolExecutor(8) as pool:
        yield {case: pool.submit(compute, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls
