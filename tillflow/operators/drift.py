"""Detect distribution drift between delivered and stored amounts with the two-sample Kolmogorov-Smirnov test.

This catches problems that pass row-level validation, such as a unit change or a partial export.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from tillflow.execution import materialize
from tillflow.operators.delta import stored_ids
from tillflow.operators.feed import parse_valid_lines
from tillflow.operators.ordering import running_totals
from tillflow.operators.records import filter_valid_amounts
from tillflow.schemas import HEADER_KEY

# Kolmogorov-Smirnov critical value at the 5% significance level.
CRITICAL_VALUE = 1.358


def amount_drift(
    feed: DataFrame, stored_headers: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Return each delivery's count of new amounts, their exact KS ``distance`` from the stored amounts, the
    ``threshold`` and a ``drifted`` flag. The last three are null if either sample is empty.

    Each new transaction contributes its maximum amount in its first delivery. Invalid rows are skipped.
    The distance is the maximum difference between the two empirical CDFs. A delivery's CDF only steps at its own
    amounts, so the maximum lies at or just below one of them, and stored amounts are ranked once for all deliveries.
    """
    amounts = _new_amounts(feed, stored_headers)
    new_counts = materialize(
        amounts.groupBy("delivery_date", "amount").agg(count("*").alias("n"))
    )
    baseline = (
        filter_valid_amounts(stored_headers)
        .selectExpr("total_amount AS amount", "1 AS m")
        .union(new_counts.selectExpr("amount", "0 AS m"))
        .groupBy("amount")
        .agg(F.sum("m").alias("m"))
    )
    cdf_diff_below = "abs(n_before / n_total - try_divide(m_before, m_total))"
    cdf_diff_at = "abs((n_before + n) / n_total - try_divide(m_before + m, m_total))"
    ks_results = (
        running_totals(new_counts, ["delivery_date"], ["amount"], ["n"])
        .join(running_totals(baseline, [], ["amount"], ["m"]), "amount")
        .groupBy("delivery_date")
        .agg(
            F.sum("n").alias("amount_count"),
            expr(f"max(greatest({cdf_diff_below}, {cdf_diff_at})) AS distance"),
            (
                critical_value * expr("sqrt(1 / sum(n) + try_divide(1, max(m_total)))")
            ).alias("threshold"),
        )
    )
    deliveries = (
        feed.select("delivery_date")
        .distinct()
        .join(ks_results, "delivery_date", "left")
    )
    return deliveries.fillna({"amount_count": 0}).withColumn(
        "drifted", expr("distance > threshold")
    )


def _new_amounts(feed: DataFrame, stored_headers: DataFrame) -> DataFrame:
    first_arrivals = materialize(
        parse_valid_lines(feed)
        .groupBy(HEADER_KEY, "delivery_date")
        .agg(F.max("total_amount").alias("amount"))
        .groupBy(HEADER_KEY)
        .agg(
            F.min("delivery_date").alias("delivery_date"),
            min_by("amount", "delivery_date").alias("amount"),
        )
        .filter("amount IS NOT NULL")
    )
    return first_arrivals.join(
        stored_ids(stored_headers, first_arrivals), HEADER_KEY, "left_anti"
    )
