"""Helpers for running text operators in Python tasks and joining their results back to the input DataFrame."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    substring,
    unhex,
)

from tillflow.execution import materialize, get_parallelism
from tillflow.joins import Lookup, join_lookup
from tillflow.llm.words import find_runs

Batches = Iterator[pa.RecordBatch]

# Vectorised text processing needs about 20x the batch size in memory, so Spark's 64 MB default is too large.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(column: str = "text") -> Column:
    """Hash the text to a 128-bit join key, so that results don't depend on ids being present or unique."""
    return substring(unhex(sha2(sanitize_text(column), 256)), 1, 16)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the Arrow batch size."""
    _limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch input sorted by numeric ``keys`` so that no group spans batches. The caller must limit group size."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(*(combined[key].to_numpy() for key in keys))[
            0
        ].max(initial=0)
        yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def with_arrow_columns(
    df: DataFrame, func: Callable[..., pa.Array], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF.

    For each batch, ``func`` receives one array per input and returns a struct array.
    """
    _limit_batch_bytes(df.sparkSession)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Spark would inline a deterministic UDF into every downstream filter on its result, evaluating it twice.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    temp_column = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_column, batch_udf(*inputs))
    return result_df.withColumns(
        {name: col(temp_column)[name] for name in batch_udf.returnType.names}
    ).drop(temp_column)


def struct_array(**columns) -> pa.StructArray:
    """Build a struct array from named columns, as returned by functions passed to ``with_arrow_columns``."""
    return pa.record_batch(columns).to_struct_array()


def join_results(
    df: DataFrame, results_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results_df`` onto ``df``. Unmatched rows get nulls.

    ``join_keys`` maps each key column name to an expression over ``df``. ``results_df`` must have at most one row
    per key, while the keys in ``df`` may be arbitrarily skewed.
    """
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    keyed_df = df.select("*", *join_keys.values()).toDF(*aliases, *join_keys)
    joined_df = join_lookup(
        keyed_df, checkpoint_lookup(results_df), list(join_keys), "left"
    )
    result_columns = [name for name in results_df.columns if name not in join_keys]
    input_columns = [
        col(alias).alias(name)
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in result_columns
    ]
    return joined_df.select(*input_columns, *result_columns)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and remove upstream shuffle files, which retries no longer need."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


def checkpoint_lookup(df: DataFrame) -> Lookup:
    """Checkpoint ``df`` as a ``Lookup``, measuring its size and removing upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return Lookup.of(df)


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that lazily builds and caches ``factory(*args)`` once per Python worker.

    ``args`` are broadcast, so the caller must limit their size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_or_create


def merge_spans(df: DataFrame, column: str) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` spans in an array column in a single sorted pass."""
    bounds_df = df.withColumns(
        {f"span_{field}s": sort_array(col(column)[field]) for field in ("start", "end")}
    )
    merge_expr = """zip_with(
        filter(span_starts, (at, i) -> i = 0 OR at > get(span_ends, i - 1)),
        filter(span_ends, (at, i) -> i = size(span_ends) - 1 OR at < get(span_starts, i + 1)),
        (first, last) -> named_struct('start', first, 'end', last))"""
    return bounds_df.withColumn(column, expr(merge_expr)).drop(
        "span_starts", "span_ends"
    )


def bucket_count(spark: SparkSession, total_size: int, max_bucket_size: int) -> int:
    """Return the number of buckets needed to stay within ``max_bucket_size``, with at least two per task."""
    return max(2 * get_parallelism(spark), -(-total_size // max_bucket_size))


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
