"""Campaign uplift against control products, and decomposition of month-over-month revenue changes.

Lines are pre-aggregated by product and day or month, so best-sellers and large campaigns don't skew later stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, trunc, try_divide

from tillflow.execution import materialize
from tillflow.functions.money import money_sum
from tillflow.functions.values import finite_or_null
from tillflow.joins import join_lookup
from tillflow.operators.products import with_sale_day

_IS_SALE = "product_id IS NOT NULL AND quantity > 0"


def campaign_uplift(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Compare the units that each campaign's products sold during the campaign with the units expected without it.

    Only dated lines with a product and a positive quantity count. The campaign period spans its first to last sale
    day, and the baseline is the preceding period of equal length. Only products sold in both periods are compared.
    Those with lines in the campaign (treatment) are expected to grow at the combined rate of the rest (control).
    Without control products, ``expected_units`` is null. An ``uplift_ratio`` of 1 means no effect; it is null if no
    units were expected.
    """
    daily_sales = materialize(
        with_sale_day(details.filter(_IS_SALE), headers)
        .groupBy(col("campaign_id").alias("sold_under"), "product_id", "sale_day")
        .agg(F.sum("quantity").alias("units"))
    )
    per_product = (
        join_lookup(daily_sales, _comparison_days(daily_sales), "sale_day")
        .groupBy("campaign_id", "product_id")
        .agg(
            expr("sum(units) FILTER (WHERE NOT in_run) AS before"),
            expr("sum(units) FILTER (WHERE in_run) AS during"),
            expr("any(sold_under <=> campaign_id) AS featured"),
        )
        .withColumn("comparable", expr("before IS NOT NULL AND during IS NOT NULL"))
    )
    treatment_filter = "FILTER (WHERE comparable AND featured)"
    control_filter = "FILTER (WHERE comparable AND NOT featured)"
    return (
        per_product.groupBy("campaign_id")
        .agg(
            expr(f"count(*) {treatment_filter} AS product_count"),
            expr(f"coalesce(sum(before) {treatment_filter}, 0) AS units_before"),
            expr(f"coalesce(sum(during) {treatment_filter}, 0) AS units_during"),
            expr(
                f"sum(double(during)) {control_filter} / sum(double(before)) {control_filter} AS trend"
            ),
        )
        .withColumn("expected_units", expr("units_before * trend"))
        .withColumn("uplift_ratio", try_divide("units_during", "expected_units"))
        .drop("trend")
    )


def revenue_changes(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return monthly revenue from dated, priced lines and decompose its month-over-month change into five effects.

    For a product sold in both months, ``volume_effect`` is the change in units at the previous month's mean price, and
    ``price_effect`` is the remainder. ``entry_effect`` and ``exit_effect`` cover products sold in only one of the two.
    ``other_effect`` is the change in non-sale lines: refunds and lines without a product or units.
    A month without lines is omitted and counts as zero revenue in the next month's comparison.
    """
    monthly_sales = (
        with_sale_day(
            details.filter(finite_or_null("total_price").isNotNull()), headers
        )
        .groupBy(
            trunc("sale_day", "month").alias("month"),
            expr(f"IF({_IS_SALE}, product_id, NULL) AS product"),
        )
        .agg(
            expr(f"sum(IF({_IS_SALE}, double(quantity), NULL)) AS units"),
            money_sum("total_price").alias("paid"),
        )
    )
    with_previous_month = (
        monthly_sales.selectExpr(
            "month",
            "product",
            "struct(units, paid) AS sold",
            "explode(array(0, 1)) AS age",
        )
        .groupBy(add_months("month", "age").alias("sale_month"), "product")
        .agg(
            expr("max(sold) FILTER (WHERE age = 0) AS now"),
            expr("max(sold) FILTER (WHERE age = 1) AS before"),
        )
    )
    effects = {
        "volume_effect": "(now.units - before.units) * before.paid / before.units",
        "price_effect": "now.paid - now.units * before.paid / before.units",
        "entry_effect": "IF(product IS NOT NULL AND before IS NULL, now.paid, 0)",
        "exit_effect": "IF(product IS NOT NULL AND now IS NULL, -before.paid, 0)",
        "other_effect": "IF(product IS NULL, zeroifnull(now.paid) - zeroifnull(before.paid), 0)",
    }
    return (
        with_previous_month.selectExpr(
            "sale_month",
            "now.paid AS revenue",
            *(f"{effect} AS {name}" for name, effect in effects.items()),
        )
        .groupBy("sale_month")
        .agg(
            *(money_sum(name).alias(name) for name in ("revenue", *effects)),
            count("revenue").alias("parts"),
        )
        .filter("parts > 0")
        .drop("parts")
    )


def _comparison_days(daily_sales: DataFrame) -> DataFrame:
    """Return one row per campaign and day, covering the campaign period and the preceding baseline period."""
    campaign_periods = (
        daily_sales.filter("sold_under IS NOT NULL")
        .groupBy(col("sold_under").alias("campaign_id"))
        .agg(
            F.min("sale_day").alias("first_day"),
            expr("datediff(max(sale_day), min(sale_day)) + 1 AS days"),
        )
    )
    return campaign_periods.withColumn(
        "day_no", expr("explode(sequence(-days, days - 1))")
    ).selectExpr(
        "campaign_id",
        "date_add(first_day, day_no) AS sale_day",
        "day_no >= 0 AS in_run",
    )
