"""Rank transactions by a per-store anomaly score that combines amount, item count and hour.

The baseline consists of three distributions per store: hour, basket size, and amount given basket size. Each
is shrunk towards the chain-wide distribution, which dominates for stores with few transactions. A
transaction's score is its surprisal in bits, relative to the most likely transaction.
Missing values contribute nothing to the score.

The model is a table with one row per store, hour and size band, so it doesn't grow with transaction volume, and
window partitions over it hold at most 25 hours times 130 bands per store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, broadcast, col, count, desc, expr, hour, when

from tillflow.execution import materialize
from tillflow.functions.dates import midnight_of
from tillflow.functions.values import finite_or_null
from tillflow.joins import join_lookup
from tillflow.operators.basket_sizes import item_counts
from tillflow.operators.ordering import with_global_row_number
from tillflow.operators.records import filter_not_null, with_sale_time

# Weight of the chain-wide amount prior, as an equivalent number of store observations.
_CHAIN_PRIOR_WEIGHT = 50
# Log amounts are modelled as Student's t with these degrees of freedom and this variance floor.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01


def transaction_features(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return each header's hour (null at exactly midnight), item count, amount and model ``cell``.

    Basket sizes are binned by powers of two and amounts are log-scaled; both preserve the sign of refunds.
    """
    band_sql = "int(sign(item_count) * floor(1 + log2(greatest(abs(double(item_count)), 1)) + 1e-9)) AS band"
    return (
        with_sale_time(headers)
        .join(item_counts(details), "transaction_id", "left")
        .withColumn(
            "hour_no", when(col("sold_at") != midnight_of("sold_at"), hour("sold_at"))
        )
        .select(
            "transaction_id",
            "store_id",
            "hour_no",
            "item_count",
            "total_amount",
            asinh(finite_or_null("total_amount")).alias("log_amount"),
            expr(f"struct(store_id, hour_no, {band_sql}) AS cell"),
        )
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Fit the hour surprisal, size band surprisal, and log amount mean and variance for each ``cell``."""
    cell_stats = features.groupBy("cell").agg(
        count("*").alias("n"),
        count("log_amount").alias("amounts"),
        expr("coalesce(sum(log_amount), 0) AS total"),
        expr("coalesce(sum(log_amount * log_amount), 0) AS squares"),
    )
    cell_stats = materialize(cell_stats.select("*", "cell.*"))
    model = _fit_amount_model(cell_stats)
    for feature in ("hour_no", "band"):
        model = model.join(_compute_surprisal(cell_stats, feature), "cell")
    return model


def rank_anomalies(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return every transaction with its anomaly ``score``, 1-based ``unusual_rank``, the typical amount for its
    store and basket size, and the ``main_reason``: ``amount``, ``items`` or ``hour``.
    """
    features = materialize(transaction_features(headers, details))
    deviation_sql = (
        f"pow(log_amount - centre, 2) / (variance * {_DEGREES_OF_FREEDOM - 2})"
    )
    scored = (
        join_lookup(features, fit_baseline(features), "cell")
        .selectExpr(
            "*",
            f"coalesce({(_DEGREES_OF_FREEDOM + 1) / 2}D * log2(1 + {deviation_sql}), 0) AS amount_bits",
        )
        .selectExpr(
            "transaction_id",
            "store_id",
            "hour_no",
            "item_count",
            "total_amount",
            "round(sinh(centre), 2) AS typical_amount",
            "round(amount_bits + band_bits + hour_no_bits, 4) AS score",
            """CASE WHEN amount_bits >= greatest(band_bits, hour_no_bits) THEN 'amount'
                    WHEN band_bits >= hour_no_bits THEN 'items' ELSE 'hour' END AS main_reason""",
        )
    )
    return with_global_row_number(
        scored, [desc("score"), "transaction_id"], "unusual_rank"
    )


def _compute_surprisal(cell_stats: DataFrame, feature: str) -> DataFrame:
    """Compute ``<feature>_bits`` per cell: the surprisal of its value relative to the store's most likely value.

    Counts are reduced by one (leave-one-out), so an anomaly doesn't inflate its own likelihood.
    """
    chain_counts = (
        filter_not_null(cell_stats, feature)
        .groupBy(feature)
        .agg(F.sum("n").alias("chain_n"))
    )
    chain_shares = chain_counts.selectExpr(
        feature, "chain_n / sum(chain_n) OVER () AS chain_share"
    )
    weight_sql = f"sum(n) OVER (PARTITION BY store_id, {feature}) - 1 + {_estimate_prior_weight(cell_stats, feature)}D * chain_share"
    return (
        cell_stats.join(broadcast(chain_shares), feature, "left")
        .withColumn("weight", expr(weight_sql))
        .selectExpr(
            "cell",
            f"coalesce(log2(max(weight) OVER (PARTITION BY store_id) / weight), 0) AS {feature}_bits",
        )
    )


def _estimate_prior_weight(cell_stats: DataFrame, feature: str) -> float:
    """Estimate the weight of a feature's chain-wide prior, as an equivalent number of store transactions.

    This is the method-of-moments estimate for a Dirichlet prior: more overdispersion across stores lowers the weight.
    """
    counts = (
        filter_not_null(cell_stats, "store_id", feature)
        .groupBy("store_id", feature)
        .agg(F.sum("n").alias("n"))
    )
    n_transactions, n_stores, n_values, association = (
        counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY store_id) AS share")
        .groupBy(feature)
        .agg(
            F.sum("n").alias("n"),
            F.sum("share").alias("stores"),
            expr("sum(n * share) / sum(n) AS closeness"),
        )
        .selectExpr(
            "sum(n)", "round(sum(stores))", "count(*)", "round(sum(closeness), 9)"
        )
        .first()
    )
    if not n_transactions:
        return 1.0
    excess_chi2 = n_transactions * (association - 1) - (n_stores - 1) * (n_values - 1)
    return max(
        (n_values - 1)
        * (n_transactions - n_stores)
        * (1 - 1 / n_stores)
        / max(excess_chi2, 1.0)
        - 1,
        1.0,
    )


def _fit_amount_model(cell_stats: DataFrame) -> DataFrame:
    """Estimate the mean (``centre``) and ``variance`` of log amounts for each cell's store and size band."""
    chain_moments = cell_stats.groupBy(col("band").alias("chain_band")).agg(
        expr("try_divide(sum(total), sum(amounts)) AS chain_total"),
        expr("try_divide(sum(squares), sum(amounts)) AS chain_squares"),
    )
    window_sql = "OVER (PARTITION BY store_id, band)"

    def build_shrinkage_sql(moment: str) -> str:
        return f"(sum({moment}) {window_sql} + {_CHAIN_PRIOR_WEIGHT} * chain_{moment}) / (sum(amounts) {window_sql} + {_CHAIN_PRIOR_WEIGHT})"

    return (
        cell_stats.join(broadcast(chain_moments), expr("band <=> chain_band"))
        .selectExpr(
            "*",
            f"{build_shrinkage_sql('total')} AS centre",
            f"{build_shrinkage_sql('squares')} AS mean_square",
        )
        .selectExpr(
            "cell",
            "centre",
            f"greatest(mean_square - centre * centre, {_MIN_VARIANCE}D) AS variance",
        )
    )
