"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.joins import BROADCAST_ROWS_CONF_KEY
from tillflow.schemas import Schema

TABLES = {
    "stored_transactions": schemas.HEADERS_SCHEMA,
    "stored_details": schemas.DETAILS_SCHEMA,
    "staged_transactions": schemas.HEADERS_SCHEMA,
    "staged_details": schemas.STAGED_DETAILS_SCHEMA,
    "transaction_feed": schemas.RAW_FEED_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "stores": schemas.STORES_SCHEMA,
    "refund_lines": schemas.REFUND_LINES_SCHEMA,
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_CONF_KEY: "-1",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session on the same executors, with its configuration isolated from other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def _to_arrow_table(rows: Sequence[Sequence], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schemas.to_ddl(schema))


def write_tables(folder: Path, **rows: Sequence[Sequence]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(rows.get(table_name, []), schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point summation error. NaN equals NaN."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows):][:3]}, lacking {expected_rows[len(actual_rows):][:3]}"


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            (i, repr(round(value, 4) + 0.0))
            for i, value in enumerate(row)
            if isinstance(value, float)
        ]
        return exact_values, rounded_floats

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def list_data_files(*folders: str | Path) -> set[Path]:
    """Return the part files under ``folders``. Spark never reuses a file name, so equal sets mean nothing was written."""
    return {file for folder in folders for file in Path(folder).rglob("part-*")}


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(owner: type, method: str, calls_done: int) -> Iterator[None]:
    """Patch a method to run normally for the first ``calls_done`` calls and raise ``Stop`` on later calls."""
    original = getattr(owner, method)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= calls_done:
            raise Stop
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
