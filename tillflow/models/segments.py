"""Segment customers with k-means on purchase frequency and mean purchase amount.

Random initialization would make the segments depend on how the table is partitioned, and a single run often ends in
a poor local optimum. So Spark first bins the customers into a grid whose size doesn't grow with their number. Multiple
initializations are tried on that summary, and the best is refined with Lloyd's algorithm over all customers.
"""

import sys
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillflow.execution import create_literal_df
from tillflow.functions.money import money_mean
from tillflow.operators.records import filter_valid_amounts
from tillflow.sources.tables import read_table, save

# Cap the mean: bad amounts can overflow it for one customer, which would make the scaling infinite for all.
_FEATURES = {
    "x": "ln(transaction_count)",
    "y": f"ln(least(mean_amount, {sys.float_info.max}D))",
}
_MODEL_SCHEMA = {
    "means": "array<double>",
    "deviations": "array<double>",
    "centres": "array<array<double>>",
}

# Fitted values are rounded to this many decimals to hide floating-point noise from summation order.
_DECIMALS = 9
_MIN_GRID_CELLS = 200
_NUM_INITS = 20
# Lloyd's algorithm always converges, so only rounding could cause it to reach this limit.
_MAX_STEPS = 1_000
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the two features, and each segment's centroid in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` to ``customer_profiles`` rows, including those unseen during fitting."""
        return self.scale(customers).select(
            *customers.columns, _nearest_centroid(self.centres).alias("segment")
        )

    def scale(self, customers: DataFrame) -> DataFrame:
        """Add the standardized features ``x`` and ``y``; a constant feature is set to 0."""
        scaled_exprs = [
            (
                f"({feature} - {mean}D) / {stddev}D AS {name}"
                if stddev
                else f"0D AS {name}"
            )
            for (name, feature), mean, stddev in zip(
                _FEATURES.items(), self.means, self.deviations
            )
        ]
        return customers.selectExpr("*", *scaled_exprs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to the ``segment_model`` table in ``folder``."""
        save(
            create_literal_df(spark, [asdict(self)], _MODEL_SCHEMA),
            folder,
            "segment_model",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentModel":
        """Read a saved model."""
        return cls(
            **read_table(spark, folder, "segment_model", _MODEL_SCHEMA).first().asDict()
        )


def customer_profiles(headers: DataFrame) -> DataFrame:
    """Return each customer's transaction count and mean amount, using positive amounts only."""
    return (
        filter_valid_amounts(headers, "customer_id")
        .filter("total_amount > 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("transaction_count"),
            money_mean("total_amount").alias("mean_amount"),
        )
    )


def fit_segments(customers: DataFrame, n_segments: int = 5) -> SegmentModel:
    """Fit the model to ``customer_profiles`` output, which is scanned several times and should be materialized."""
    model = _fit_scaling(customers)
    points = model.scale(customers)
    cells = _grid_cells(points)
    if len(cells) == 0:
        return model
    return replace(
        model,
        centres=_refine_centroids(
            points, _init_centroids(cells[:, :2], cells[:, 2], n_segments)
        ),
    )


def _fit_scaling(customers: DataFrame) -> SegmentModel:
    means_sql = ", ".join(
        f"coalesce(round(avg({feature}), {_DECIMALS}), 0)"
        for feature in _FEATURES.values()
    )
    stddevs_sql = ", ".join(
        f"coalesce(round(stddev_pop({feature}), {_DECIMALS}), 0)"
        for feature in _FEATURES.values()
    )
    return SegmentModel(
        *customers.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first(),
        [[0.0, 0.0]],
    )


def _grid_cells(points: DataFrame) -> np.ndarray:
    """Return the mean point and weight of each non-empty grid cell.

    Cells widen away from the origin, so an axis has at most about 250 regardless of outliers. If too few cells
    are occupied, each is subdivided into 256, which keeps the cell count below 52,000.
    """
    for resolution in (8 * 16**step for step in range(7)):
        cells = (
            points.groupBy(
                *(expr(f"floor(asinh({name}) * {resolution})") for name in _FEATURES)
            )
            .agg(
                *_mean_point(),
                count("*").alias("weight"),
                expr("min(x) < max(x) OR min(y) < max(y) AS mixed"),
            )
            .collect()
        )
        if len(cells) >= _MIN_GRID_CELLS or not any(cell.mixed for cell in cells):
            break
    return np.array(sorted((cell.mean_x, cell.mean_y, cell.weight) for cell in cells))


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, n_segments: int
) -> list[list[float]]:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(cells, weights, n_segments, rng) for _ in range(_NUM_INITS)
    ]
    best_centres = min(
        runs,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )
    return sorted(best_centres.round(_DECIMALS).tolist())


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, n_segments: int, rng: np.random.Generator
) -> np.ndarray:
    centres = np.empty((0, 2))
    sampling_weights = weights
    while len(centres) < n_segments and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centres).min(axis=1)
    for _ in range(_MAX_STEPS):
        previous_centres = centres.copy()
        labels = _squared_distances(cells, centres).argmin(axis=1)
        for segment in np.unique(labels):
            centres[segment] = np.average(
                cells[labels == segment], axis=0, weights=weights[labels == segment]
            )
        if np.array_equal(previous_centres, centres):
            return centres
    raise RuntimeError(f"The starting segments didn't settle in {_MAX_STEPS} steps")


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centres) ** 2).sum(axis=2)


def _refine_centroids(
    points: DataFrame, centres: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm until the fraction of reassigned customers is within the convergence tolerance."""
    previous_segment = lit(-1)
    for _ in range(_MAX_STEPS):
        segment = _nearest_centroid(centres)
        segment_stats = (
            points.withColumns({"segment": segment, "segment_before": previous_segment})
            .groupBy("segment")
            .agg(
                *_mean_point(),
                count("*").alias("members"),
                expr("count_if(segment != segment_before) AS moved"),
            )
            .collect()
        )
        if sum(row.moved for row in segment_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.members for row in segment_stats
        ):
            return centres
        means = {row.segment: [row.mean_x, row.mean_y] for row in segment_stats}
        centres, previous_segment = [
            means.get(segment_id, centre) for segment_id, centre in enumerate(centres)
        ], segment
    raise RuntimeError(f"The segments didn't settle in {_MAX_STEPS} steps")


def _mean_point() -> list[Column]:
    return [
        expr(f"round(avg({name}), {_DECIMALS}) AS mean_{name}") for name in _FEATURES
    ]


def _nearest_centroid(centres: list[list[float]]) -> Column:
    distances_sql = ", ".join(
        f"struct((x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D) AS distance, {segment_id} AS segment)"
        for segment_id, (x, y) in enumerate(centres)
    )
    return expr(f"array_min(array({distances_sql})).segment")
