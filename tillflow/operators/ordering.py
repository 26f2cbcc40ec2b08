"""Running totals and previous-row lookups over ordered groups of any size.

A window function sorts each group in a single task. These operators first range-partition the rows by
the sort order, so a large group spans many tasks. Each partition is processed independently, and one summary
row per partition and group carries over the state from preceding partitions.

Group columns must not be null, and ``order_by`` must uniquely identify the rows within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillflow.execution import materialize

_PARTITION_ID_COLUMN = "slice_no"


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each column ``c`` in ``sum_columns``, add ``c_before``, its sum over the group's preceding rows, and
    ``c_total``, its sum over the whole group."""
    partitioned = _range_partition(df, group_by, order_by)
    group_window = Window.partitionBy(*group_by).orderBy(_PARTITION_ID_COLUMN)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_by, _PARTITION_ID_COLUMN)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .select(
            *group_by,
            _PARTITION_ID_COLUMN,
            *(
                F.sum(column).over(preceding_partitions).alias(f"{column}_before")
                for column in sum_columns
            ),
            *(
                F.sum(column).over(all_partitions).alias(f"{column}_total")
                for column in sum_columns
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(*group_by, _PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{column}_before": zeroifnull(f"{column}_before")
        + zeroifnull(F.sum(column).over(preceding_rows))
        for column in sum_columns
    }
    return (
        partitioned.join(offsets, [*group_by, _PARTITION_ID_COLUMN])
        .withColumns(prefix_sums)
        .drop(_PARTITION_ID_COLUMN)
    )


def with_last_non_null(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``latest``: the last non-null value of ``column`` in the group's preceding rows, null if there is none."""
    partitioned = _range_partition(df, group_by, order_by)
    # Only a partition's last value can carry over to later partitions, so broadcast one row per partition.
    non_null_row = when(col(column).isNotNull(), struct(*group_by, *order_by, column))
    last_rows = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        F.max(non_null_row).alias("last_row")
    )
    carryover = last_rows.select(
        _PARTITION_ID_COLUMN,
        _last_before("last_row", Window.orderBy(_PARTITION_ID_COLUMN)).alias(
            "handed_over"
        ),
    )
    same_group = expr(" AND ".join(f"handed_over.{name} = {name}" for name in group_by))
    carryover_value = when(same_group, col(f"handed_over.{column}"))
    return (
        partitioned.withColumn(
            "latest",
            _last_before(
                column,
                Window.partitionBy(*group_by, _PARTITION_ID_COLUMN).orderBy(*order_by),
            ),
        )
        .join(broadcast(carryover), _PARTITION_ID_COLUMN)
        .select(*df.columns, coalesce("latest", carryover_value).alias("latest"))
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the previous row's ``order_by`` columns, null for the first row of a group."""
    with_sort_key = df.withColumn("own_place", struct(*order_by))
    return with_last_non_null(with_sort_key, group_by, order_by, "own_place").select(
        *df.columns, col("latest").alias("previous")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add a 1-based row number over the whole table. The sort is the only shuffle of the input rows."""
    id_columns = {
        _PARTITION_ID_COLUMN: spark_partition_id(),
        "row_no": monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order_by).withColumns(id_columns))
    offsets = (
        numbered.groupBy(_PARTITION_ID_COLUMN)
        .agg(count("*").alias("slice_rows"), F.max("row_no").alias("last_no"))
        .selectExpr(
            _PARTITION_ID_COLUMN,
            f"sum(slice_rows) OVER (ORDER BY {_PARTITION_ID_COLUMN}) - last_no AS shift",
        )
    )
    return numbered.join(broadcast(offsets), _PARTITION_ID_COLUMN).selectExpr(
        *df.columns, f"row_no + shift AS {output_column}"
    )


def _last_before(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and add partition ids. Boundaries are sampled, so materialize to keep the ids stable on reuse."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )
