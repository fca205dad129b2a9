"""Report entry points that run on a directory of raw tables or a persisted silver layer."""

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import CUSTOMER_UPDATES
from martwright.plans.silver import open_silver
from martwright.reports import (
    customers,
    estimates,
    fulfilment,
    geography,
    orders,
    products,
    revenue,
)
from martwright.storage.scratch import create_scratch_folder


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with each item and payment counted once."""
    return orders.build_order_facts(open_silver(spark, data_dir))


def last_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's last review in source order."""
    return orders.get_last_reviews(open_silver(spark, data_dir).rows("reviews"))


def sorted_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders to files, sorted by customer and purchase time."""
    return orders.export_by_customer(
        open_silver(spark, data_dir).rows("orders"),
        f"{create_scratch_folder(spark, 'export')}/orders",
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, month and category, with subtotals and a grand total."""
    return revenue.rollup_by_month_and_category(open_silver(spark, data_dir))


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per customer state, with rolling 7-day and cumulative totals."""
    return revenue.aggregate_by_state_and_day(fact_orders(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return revenue.rank_top_products(open_silver(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment totals by payment method."""
    return revenue.pivot_by_payment_method(open_silver(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(fact_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new customers who order again in later months."""
    return customers.compute_retention(fact_orders(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs, with confidence and lift."""
    return products.find_copurchase_pairs(open_silver(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.compute_copurchase_rank(open_silver(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, review score and on-time performance per seller."""
    return fulfilment.compute_seller_metrics(open_silver(spark, data_dir))


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and lateness by seller state and customer state."""
    return fulfilment.compute_lane_metrics(open_silver(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delay relative to the estimated delivery date."""
    return fulfilment.aggregate_scores_by_delay(open_silver(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of open and overdue orders at the end of each day."""
    return fulfilment.compute_daily_backlog(open_silver(spark, data_dir))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location, city and state for each zip prefix."""
    return geography.build_zip_lookup(open_silver(spark, data_dir))


def standardize_customer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled customer cities to known cities in the same state."""
    return geography.standardize_cities(open_silver(spark, data_dir))


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller-to-customer distance and freight charge of each shipment."""
    return geography.compute_shipment_distances(open_silver(spark, data_dir))


def seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers within 50 km of each zip prefix."""
    return geography.find_nearby_sellers(open_silver(spark, data_dir))


def approx_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of customers, orders, products and sellers."""
    return estimates.estimate_monthly_counts(open_silver(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the rolling 30-day and cumulative counts of customers who ordered."""
    return estimates.estimate_active_customers(open_silver(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per customer state."""
    return estimates.estimate_delivery_percentiles(open_silver(spark, data_dir))
