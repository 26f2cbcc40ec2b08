"""Helpers for building small synthetic text DataFrames and edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "text_key",
    "salt",
    "hot_hash",
    "column_0",
    "node",
    "place",
    "hit",
    "a.b",
)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns that an operator must preserve, and ``output_columns`` that it must overwrite."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(len(set(row.__fields__)) == len(row) for row in rows)


def random_words(seed: object, n_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def join_words(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def folded_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
