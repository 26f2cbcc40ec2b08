"""The distribution of transaction amounts. Null, NaN and infinite amounts are excluded; refunds are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillflow.joins import join_lookup
from tillflow.operators.quantiles import (
    filter_outliers,
    compute_iqr_fences,
    outlier_side,
    ranked_values,
)
from tillflow.operators.records import filter_valid_amounts, union_by_name

OUTLIER_COLUMNS = ["transaction_id", "store_id", "total_amount", "side", "fence"]


def histogram(headers: DataFrame, bins: int = 20) -> DataFrame:
    """Count amounts in ``bins`` equal-width bins from the minimum to the maximum, including empty bins."""
    amounts = filter_valid_amounts(headers)
    low, high = amounts.agg(F.min("total_amount"), F.max("total_amount")).first()
    bin_count = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    start_sql = f"double('{low}')"
    span_sql = f"double('{high - low}')"
    bin_no = expr(
        f"int(least(floor(try_divide((total_amount - {start_sql}) * {bins}, {span_sql})), {bins - 1}))"
    )
    empty_bins = headers.sparkSession.range(bin_count, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    return (
        union_by_name(amounts.withColumn("bin_no", bin_no), empty_bins)
        .groupBy("bin_no")
        .agg(count("total_amount").alias("transaction_count"))
        .selectExpr(
            "bin_no",
            f"{start_sql} + bin_no * {span_sql} / {bins} AS lower_edge",
            f"{start_sql} + (bin_no + 1) * {span_sql} / {bins} AS upper_edge",
            "transaction_count",
        )
    )


def box_plot_stats(headers: DataFrame) -> DataFrame:
    """Return one row of box plot statistics: count, min, max, exact quartiles, whiskers and outlier count."""
    ranked = ranked_values(filter_valid_amounts(headers), [], "total_amount")
    iqr_stats = _as_literals(compute_iqr_fences(ranked, []))
    return (
        ranked.withColumns(iqr_stats)
        .withColumn("side", outlier_side("value"))
        .agg(
            expr("coalesce(sum(copies), 0) AS amount_count"),
            F.min("value").alias("min_amount"),
            iqr_stats["q1"].alias("q1"),
            iqr_stats["median"].alias("median_amount"),
            iqr_stats["q3"].alias("q3"),
            F.max("value").alias("max_amount"),
            expr("min(value) FILTER (WHERE side IS NULL) AS lower_whisker"),
            expr("max(value) FILTER (WHERE side IS NULL) AS upper_whisker"),
            expr(
                "coalesce(sum(copies) FILTER (WHERE side IS NOT NULL), 0) AS outlier_count"
            ),
        )
    )


def find_outliers(headers: DataFrame) -> DataFrame:
    """Return the headers whose amount is outside the chain-wide IQR fences."""
    amounts = filter_valid_amounts(headers)
    iqr_stats = _as_literals(
        compute_iqr_fences(ranked_values(amounts, [], "total_amount"), [])
    )
    return filter_outliers(amounts.withColumns(iqr_stats), "total_amount").select(
        *OUTLIER_COLUMNS
    )


def store_fences(headers: DataFrame) -> DataFrame:
    """Compute each store's amount count, exact quartiles and IQR fences."""
    return compute_iqr_fences(
        ranked_values(
            filter_valid_amounts(headers, "store_id"), ["store_id"], "total_amount"
        ),
        ["store_id"],
    )


def find_store_outliers(headers: DataFrame) -> DataFrame:
    """Return the headers whose amount is outside their store's IQR fences, with that store's median."""
    amounts_with_fences = join_lookup(
        filter_valid_amounts(headers, "store_id"), store_fences(headers), "store_id"
    )
    return filter_outliers(amounts_with_fences, "total_amount").selectExpr(
        *OUTLIER_COLUMNS, "median AS store_median"
    )


def _as_literals(single_row_df: DataFrame) -> dict[str, Column]:
    return {
        name: lit(value).cast("double")
        for name, value in single_row_df.first().asDict().items()
    }
