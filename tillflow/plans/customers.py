"""Customer analytics jobs: value, retention, segmentation and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.execution import materialize
from tillflow.models import recommendations, segments
from tillflow.operators import customers
from tillflow.plans.workspace import resolve_output_folder
from tillflow.sources.tables import stored_details, stored_headers


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(stored_headers(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning customers in each month after their first purchase."""
    return customers.cohort_retention(stored_headers(spark, data_dir))


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by frequency and spend, saving the model to assign new customers."""
    profiles = materialize(segments.customer_profiles(stored_headers(spark, data_dir)))
    model = segments.fit_segments(profiles)
    model.save(spark, resolve_output_folder(spark, output))
    return model.assign(profiles)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer hasn't bought, holding out the last four weeks for evaluation."""
    train_df, _ = _split_purchases(spark, data_dir)
    return recommendations.recommend(train_df)


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many customers bought a top-k recommendation in the four-week holdout, for each k."""
    train_df, test_df = _split_purchases(spark, data_dir)
    return recommendations.hit_rates(recommendations.recommend(train_df), test_df)


def _split_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    purchases = recommendations.extract_purchases(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )
    return recommendations.split_train_test(purchases)
