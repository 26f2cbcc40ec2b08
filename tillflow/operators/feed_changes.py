"""Detect changes between feed deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lead

from tillflow.execution import materialize
from tillflow.functions.dates import day_of
from tillflow.operators.feed import (
    HEADER_VALUE_COLUMNS,
    PARSED_LINE_COLUMNS,
    read_lines,
    parse_valid_lines,
)
from tillflow.operators.records import filter_not_null
from tillflow.schemas import HEADER_KEY

_DELIVERIES_PER_WORD = 63


def delivery_changes(feed: DataFrame) -> DataFrame:
    """Return the transactions that each delivery ``added``, ``dropped`` or changed (``header``, ``details``, ``both``)
    relative to the previous delivery. Invalid rows are skipped and values are compared after parsing.

    Header and line sets are compared exactly without collecting them into arrays. Each distinct header and line gets
    a presence bitmap with one bit per delivery, and a difference between adjacent bits marks a change.
    """
    bit_positions = broadcast(materialize(_assign_bit_positions(feed)))
    group_cols = [HEADER_KEY, "word"]
    header_cols = group_cols + HEADER_VALUE_COLUMNS
    line_cols = group_cols + PARSED_LINE_COLUMNS
    versions = (
        parse_valid_lines(feed)
        .join(bit_positions, "delivery_date")
        .groupingSets([header_cols, line_cols], *header_cols, *PARSED_LINE_COLUMNS)
        .agg(expr("bit_or(bit) AS held"), expr("grouping(store_id) = 0 AS is_header"))
        .selectExpr(
            *group_cols, "is_header", "held", "held ^ shiftleft(held, 1) AS turns"
        )
    )
    change_type = """CASE WHEN shiftleft(held, 1) & bit = 0 THEN 'added'
                          WHEN held & bit = 0 THEN 'dropped'
                          WHEN detail_turns & bit = 0 THEN 'header'
                          WHEN header_turns & bit = 0 THEN 'details'
                          ELSE 'both' END AS change_type"""
    return (
        versions.groupBy(*group_cols)
        .agg(
            expr("bit_or(held) AS held"),
            expr("bit_or(turns) FILTER (WHERE is_header) AS header_turns"),
            expr("bit_or(turns) FILTER (WHERE NOT is_header) AS detail_turns"),
        )
        .withColumn("place", expr(f"explode(sequence(1, {_DELIVERIES_PER_WORD}))"))
        .withColumn("bit", expr("shiftleft(1L, place)"))
        .filter("(header_turns | detail_turns) & bit != 0")
        .join(bit_positions, ["word", "bit"])
        .selectExpr("delivery_date", HEADER_KEY, change_type)
    )


def find_withdrawn_transactions(feed: DataFrame) -> DataFrame:
    """Return transactions permanently removed from the feed while their sale day was still in the resend window.

    Aging out of the window is not a withdrawal. A delivery's window covers every day from its oldest complete day
    onward, however few transactions a later day has. A day is complete if it has the delivery's peak transaction
    count, or at least a fifth of that peak and at least half of its own count in the previous delivery. Earlier days
    hold only isolated resends. Invalid rows also count as evidence that a transaction was delivered.
    """
    delivered = (
        read_lines(feed)
        .groupBy(HEADER_KEY, "delivery_date")
        .agg(F.min(day_of("sold_at")).alias("sale_day"))
        .withColumn(
            "sent_next",
            lead("delivery_date").over(
                Window.partitionBy(HEADER_KEY).orderBy("delivery_date")
            ),
        )
    )
    delivery_dates = feed.select("delivery_date").distinct()
    next_deliveries = delivery_dates.selectExpr(
        "*", "lead(delivery_date) OVER (ORDER BY delivery_date) AS next_delivery"
    )
    delivered = materialize(
        filter_not_null(delivered, HEADER_KEY, "sale_day").join(
            broadcast(next_deliveries), "delivery_date"
        )
    )
    daily_counts = delivered.groupBy(
        "delivery_date", "next_delivery", "sale_day"
    ).count()
    previous_counts = daily_counts.selectExpr(
        "next_delivery AS delivery_date", "sale_day", "count AS before"
    )
    resend_windows = (
        daily_counts.join(previous_counts, ["delivery_date", "sale_day"], "left")
        .withColumn("busiest", F.max("count").over(Window.partitionBy("delivery_date")))
        .filter(
            "count = busiest OR 5 * count >= busiest AND 2 * count >= coalesce(before, 0)"
        )
        .groupBy(col("delivery_date").alias("next_delivery"))
        .agg(F.min("sale_day").alias("resent_from"))
    )
    return (
        delivered.filter("sent_next IS NULL")
        .join(broadcast(resend_windows), "next_delivery")
        .filter("sale_day >= resent_from")
        .selectExpr(
            HEADER_KEY,
            "sale_day",
            "delivery_date AS last_delivery",
            "next_delivery AS missing_from",
        )
    )


def _assign_bit_positions(feed: DataFrame) -> DataFrame:
    """Assign each delivery a ``bit`` in a 64-bit ``word`` in date order, producing at most two rows per date.

    A word's lowest bit repeats the previous word's last delivery, so consecutive deliveries always share a word.
    """
    primary_position = f"struct(n DIV {_DELIVERIES_PER_WORD} AS word, shiftleft(1L, n % {_DELIVERIES_PER_WORD} + 1) AS bit)"
    overlap_position = f"IF((n + 1) % {_DELIVERIES_PER_WORD} = 0, struct((n + 1) DIV {_DELIVERIES_PER_WORD} AS word, 1L AS bit), NULL)"
    return (
        feed.select("delivery_date")
        .distinct()
        .selectExpr(
            "delivery_date", "row_number() OVER (ORDER BY delivery_date) - 1 AS n"
        )
        .selectExpr(
            "delivery_date",
            f"inline(array_compact(array({primary_position}, {overlap_position})))",
        )
    )
