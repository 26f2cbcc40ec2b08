"""Helpers that control Spark execution: materialization, predicate pushdown and parallelism."""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit

from tillflow.schemas import Schema, to_ddl
from tillflow.sources.storage import is_local, get_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    # A checkpoint inherits its plan's expression IDs, which make a join with ``rows`` ambiguous, and its size estimate.
    # Joins multiply estimates, so in a loop they grow to millions of digits and planning takes longer than execution.
    # Build a new DataFrame over the checkpointed RDD to reset both.
    checkpoint_jdf = rows.checkpoint()._jdf
    fresh_jdf = checkpoint_jdf.sparkSession().internalCreateDataFrame(
        checkpoint_jdf.logicalPlan().rdd(), checkpoint_jdf.schema(), False
    )
    return DataFrame(fresh_jdf, rows.sparkSession)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and collect the given counts or sums in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, {name: observation.get[name] or 0 for name in metrics}


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown on it. Intended for expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    evaluate it twice. Filters on a generator's output are not pushed down, so the value is wrapped in ``explode``.
    """
    return rows.withColumn(name, explode(array(value)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE can't resize: the shuffle partitions, with at least one per core.

    In local mode, Spark's default of 200 shuffle partitions is ignored.
    """
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few rows (log entries, model parameters) without starting a Python worker."""
    payload = json.dumps(list(rows), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(payload), f"array<struct<{to_ddl(schema)}>>"))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
