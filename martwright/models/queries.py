"""Entry points that train and apply the models on a directory of raw tables or a stored silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.geo import is_valid_coordinate
from martwright.models import (
    categories,
    delivery,
    demand,
    recommendations,
    review_text,
    zones,
)
from martwright.plans.silver import open_silver
from martwright.reports.orders import build_order_facts

# First day of the prediction period; earlier data is used for training.
CUTOFF = date(2024, 10, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after the cutoff."""
    features = delivery.build_order_features(
        open_silver(spark, data_dir), cutoff, delivery.HAS_LATE_LABEL
    )
    return delivery.predict_lateness(features)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the delivery time in days for each order placed on or after the cutoff."""
    return delivery.predict_delivery_days(
        delivery.build_order_features(
            open_silver(spark, data_dir), cutoff, delivery.HAS_DELIVERY_DAYS
        )
    )


def review_text_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict from its text the probability that each review created on or after the cutoff is negative."""
    tokenized = review_text.tokenize_reviews(
        open_silver(spark, data_dir).unique("reviews")
    )
    return review_text.predict_negative(tokenized, cutoff)


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each low-scoring review the dominant topic of its comment."""
    return review_text.assign_complaint_topics(
        review_text.tokenize_reviews(open_silver(spark, data_dir).unique("reviews"))
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its measures."""
    return categories.suggest_categories(
        open_silver(spark, data_dir).unique("products")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer that they had not bought before the cutoff."""
    return recommendations.recommend(
        recommendations.get_purchases_before(open_silver(spark, data_dir), cutoff)
    )


def state_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per customer state."""
    return demand.forecast_orders(
        build_order_facts(open_silver(spark, data_dir)), cutoff
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all valid address coordinates into twenty compact delivery zones."""
    points = (
        open_silver(spark, data_dir)
        .values("geolocation", "geolocation_lat", "geolocation_lng")
        .toDF("lat", "lng")
    )
    return zones.cluster_into_zones(points.filter(is_valid_coordinate("lat", "lng")))
