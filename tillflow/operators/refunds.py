"""Match refunds to their original purchases. The tills don't record that link."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillflow.execution import materialize
from tillflow.functions.values import finite_or_null
from tillflow.joins import join_lookup
from tillflow.operators.ordering import running_totals, with_last_non_null
from tillflow.operators.records import union_by_name, with_sale_time
from tillflow.schemas import DETAIL_KEY, HEADER_KEY

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_SORT_COLUMNS = ["sold_at", "is_refund", "in_ledger", DETAIL_KEY]
_TRACEABLE = (
    "(customer_id IS NOT NULL AND product_id IS NOT NULL AND sold_at IS NOT NULL)"
)


def match_refunds(
    headers: DataFrame, details: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Match each refund line, stored or ``in_ledger``, to the customer's latest preceding purchase of that product.

    The ``finding`` is the first that applies:

    ``untraceable``    the customer, product or timestamp is unknown
    ``no_purchase``    there is no purchase at or before the time of the refund
    ``over_quantity``  cumulative refunded units, including this refund, exceed the units on the purchase line
    ``unpriced``       the unit price paid or refunded is unknown
    ``overpaid``       the unit price refunded is more than half a cent above the one paid
    ``matched``        none of the above
    """
    customer_headers = (
        with_sale_time(headers)
        .select(HEADER_KEY, "customer_id", "sold_at")
        .filter("customer_id IS NOT NULL")
    )
    stored_lines = join_lookup(
        details, customer_headers, HEADER_KEY, "left"
    ).withColumn("in_ledger", lit(False))
    lines = materialize(
        union_by_name(
            stored_lines,
            with_sale_time(ledger)
            .filter("quantity < 0")
            .withColumn("in_ledger", lit(True)),
        )
        .filter(f"quantity < 0 OR quantity > 0 AND {_TRACEABLE}")
        .withColumns(
            {
                "is_refund": col("quantity") < 0,
                "price": finite_or_null("price_at_purchase"),
            }
        )
        .selectExpr(
            *_CUSTOMER_PRODUCT_KEY,
            *_SORT_COLUMNS,
            "price",
            "abs(CAST(quantity AS DECIMAL(19))) AS units",
        )
    )
    traceable = lines.filter(_TRACEABLE)
    refunded_keys = (
        traceable.filter("is_refund").select(*_CUSTOMER_PRODUCT_KEY).distinct()
    )
    timelines = join_lookup(
        traceable, refunded_keys, _CUSTOMER_PRODUCT_KEY, "left_semi"
    ).withColumn(
        "purchase",
        when(~col("is_refund"), struct(DETAIL_KEY, "sold_at", "price", "units")),
    )
    refunds = with_last_non_null(
        timelines, _CUSTOMER_PRODUCT_KEY, _SORT_COLUMNS, "purchase"
    ).filter("is_refund")
    refunds = materialize(
        refunds.withColumn("purchase_detail_id", col(f"latest.{DETAIL_KEY}"))
    )
    matched_refunds = running_totals(
        refunds.filter("latest IS NOT NULL"),
        ["purchase_detail_id"],
        _SORT_COLUMNS,
        ["units"],
    )
    return union_by_name(
        matched_refunds,
        refunds.filter("latest IS NULL"),
        lines.filter(f"NOT {_TRACEABLE}"),
    ).selectExpr(
        DETAIL_KEY,
        "in_ledger",
        *_CUSTOMER_PRODUCT_KEY,
        "price AS refunded_price",
        "purchase_detail_id",
        "latest.price AS paid_price",
        "datediff(CAST(sold_at AS DATE), CAST(latest.sold_at AS DATE)) AS days_kept",
        f"""CASE WHEN NOT {_TRACEABLE} THEN 'untraceable'
                 WHEN latest IS NULL THEN 'no_purchase'
                 WHEN units_before + units > latest.units THEN 'over_quantity'
                 WHEN price IS NULL OR latest.price IS NULL THEN 'unpriced'
                 WHEN price - latest.price > 0.005D THEN 'overpaid'
                 ELSE 'matched' END AS finding""",
    )
