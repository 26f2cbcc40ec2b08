"""Exact ranks, quantiles and IQR fences for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in a single task. These operators instead count
each distinct value and rank the values across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tillflow.execution import materialize
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.ordering import running_totals

# The fences lie 1.5 interquartile ranges outside the quartiles. A value must cross one by more than the
# tolerance, so that floating-point noise can't turn a value on the fence into an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 0.000001


def value_counts(df: DataFrame, group_by: Sequence[str], value_sql: str) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its frequency as ``copies``."""
    non_null = df.selectExpr(*group_by, f"{value_sql} AS value").filter(
        "value IS NOT NULL"
    )
    return non_null.groupBy(*group_by, "value").agg(count("*").alias("copies"))


def ranked_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``copies_before`` (the count of smaller values) and ``copies_total`` (the group size) to ``value_counts``."""
    return running_totals(counts, group_by, ["value"], ["copies"])


def ranked_values(df: DataFrame, group_by: Sequence[str], value_sql: str) -> DataFrame:
    """Compute ``ranked_counts`` for the values of a column or expression."""
    return ranked_counts(value_counts(df, group_by, value_sql), group_by)


def with_rank_stats(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """For each named, non-null numeric expression, add a struct of row counts giving the row's global rank:
    ``below`` (smaller values), ``tied`` (equal values, including this row) and ``total``.

    ``df`` is read several times, so materialize it if it is expensive to compute.
    """
    stack_args = ", ".join(
        f"'{name}', CAST({value_sql} AS DOUBLE)" for name, value_sql in measures.items()
    )
    stacked = df.selectExpr(f"stack({len(measures)}, {stack_args}) AS (measure, value)")
    ranked = materialize(ranked_values(stacked, ["measure"], "value"))
    for name, value_sql in measures.items():
        rank_stats = ranked.filter(f"measure = '{name}'").selectExpr(
            "value",
            f"struct(copies_before AS below, copies AS tied, copies_total AS total) AS {name}",
        )
        with_value = df.selectExpr("*", f"CAST({value_sql} AS DOUBLE) AS value")
        df = join_lookup(with_value, Lookup.of_written(rank_stats), "value").drop(
            "value"
        )
    return df


def quantile(fraction: float, skipped: str = "0", size: str = "copies_total") -> Column:
    """Return an aggregate expression over ``ranked_values`` for the linearly interpolated quantile.

    Pass ``skipped`` and ``size`` to ignore the ``skipped`` smallest values and use only the next ``size``.
    """
    position = f"{fraction}D * ({size} - 1)"
    lower = f"max(value) FILTER (WHERE copies_before <= {skipped} + floor({position}))"
    upper = f"max(value) FILTER (WHERE copies_before <= {skipped} + ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def compute_iqr_fences(
    ranked: DataFrame,
    group_by: Sequence[str],
    skipped: str = "0",
    size: str = "copies_total",
) -> DataFrame:
    """Compute ``value_count``, ``q1``, ``median``, ``q3`` and both fences for each group of ``ranked_values``."""
    return (
        ranked.groupBy(*group_by)
        .agg(
            expr(f"max({size}) AS value_count"),
            quantile(0.25, skipped, size).alias("q1"),
            quantile(0.5, skipped, size).alias("median"),
            quantile(0.75, skipped, size).alias("q3"),
        )
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
            f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
        )
    )


def outlier_side(value_sql: str) -> Column:
    """Return ``low`` if the value is below the row's ``low_fence``, ``high`` if above its ``high_fence``, else null."""
    return expr(f"""CASE WHEN {value_sql} < low_fence - {FENCE_TOLERANCE}D THEN 'low'
                 WHEN {value_sql} > high_fence + {FENCE_TOLERANCE}D THEN 'high' END""")


def filter_outliers(df: DataFrame, value_sql: str) -> DataFrame:
    """Keep the rows whose value is outside their own fence columns, adding the ``side`` and the ``fence`` crossed."""
    outliers = df.withColumn("side", outlier_side(value_sql)).filter("side IS NOT NULL")
    return outliers.selectExpr("*", "IF(side = 'low', low_fence, high_fence) AS fence")
