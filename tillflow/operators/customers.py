"""Customer value and retention metrics, computed from headers with a valid date and a customer id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, datediff, explode, expr

from tillflow.execution import materialize
from tillflow.functions.dates import month_of
from tillflow.functions.money import money_sum
from tillflow.operators.quantiles import with_rank_stats
from tillflow.operators.records import filter_valid_dates


def rfm_scores(headers: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Return each customer's recency, frequency and monetary value, with scores from 1 to ``num_buckets``.

    Scores increase with the fraction of customers who rank strictly lower, so ties get the same score.
    """
    customers = materialize(
        filter_valid_dates(headers, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max("sale_day").alias("last_day"),
            count("*").alias("transaction_count"),
            F.round(money_sum("total_amount"), 2).alias("total_amount"),
        )
    )
    measures = {
        "recency": "unix_date(last_day)",
        "frequency": "transaction_count",
        "amount": "total_amount",
    }
    return with_rank_stats(customers, measures).select(
        "customer_id",
        datediff(customers.agg(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        "transaction_count",
        "total_amount",
        *(
            expr(
                f"int(1 + {num_buckets} * {name}.below DIV {name}.total) AS {name}_score"
            )
            for name in measures
        ),
    )


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Return active customers and retention by cohort (month of first purchase) and months elapsed.

    Each customer's collected set has at most one entry per calendar month, regardless of purchase volume.
    """
    months_since = "(year(active) - year(cohort_month)) * 12 + month(active) - month(cohort_month) AS months_since"
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_valid_dates(headers, "customer_id")
        .groupBy("customer_id")
        .agg(
            collect_set(month_of("sale_day")).alias("months"),
            F.min(month_of("sale_day")).alias("cohort_month"),
        )
        .select("cohort_month", explode("months").alias("active"))
        .groupBy("cohort_month", expr(months_since))
        .agg(count("*").alias("active_customers"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .selectExpr("*", "100 * active_customers / cohort_size AS retention_percent")
    )
