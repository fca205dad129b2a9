"""The six dimension tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from martwright.datasets import GEOLOCATION, TRACKED_ATTRIBUTES
from martwright.functions.dates import month_name, weekday_name
from martwright.operators.dedup import first_per_key, last_per_key
from martwright.operators.joins import lookup
from martwright.operators.scd import VERSION_COLUMNS, with_versions
from martwright.plans.sales import SALES_ORDER
from martwright.plans.silver import Silver


def customer_dimension(silver: Silver) -> DataFrame:
    """Return the latest attributes of each customer with an order (SCD Type 1); null for unknown customers."""
    latest_customers = last_per_key(silver.rows("customers"), ["customer_id"])
    customer_ids = silver.rows("orders").select("customer_id").distinct()
    return customer_ids.join(latest_customers, "customer_id", "left").select(
        "customer_id", *TRACKED_ATTRIBUTES
    )


def customer_history(sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one version per materialized sales row, effective from its purchase time.

    There is no change detection, so multiple rows of the same order produce zero-duration versions.
    """
    columns = ["customer_id", *TRACKED_ATTRIBUTES, "order_purchase_timestamp"]
    versions = with_versions(
        sales.select(*columns, *SALES_ORDER),
        "customer_id",
        "order_purchase_timestamp",
        SALES_ORDER,
    )
    return versions.select(*columns, *VERSION_COLUMNS)


def product_dimension(silver: Silver) -> DataFrame:
    """Return all products, including unsold ones, with the first English translation of their category."""
    translations = first_per_key(
        silver.rows("translation"), ["product_category_name"]
    ).drop("row_no")
    return lookup(
        silver.unique("products"),
        translations,
        "product_category_name",
        like=silver.scan("products"),
    ).select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def seller_dimension(silver: Silver) -> DataFrame:
    """Return all sellers, including those with no sales."""
    return silver.unique("sellers").select("seller_id", "seller_city", "seller_state")


def geolocation_dimension(silver: Silver) -> DataFrame:
    """Return the distinct cleaned geolocation points. A zip prefix can have many points."""
    return silver.distinct("geolocation", *GEOLOCATION.columns)


def date_dimension(silver: Silver) -> DataFrame:
    """Return calendar attributes per distinct purchase timestamp (not truncated to a date), sorted ascending."""
    timestamps = (
        silver.rows("orders").selectExpr("order_purchase_timestamp AS date").distinct()
    )
    return timestamps.orderBy(asc_nulls_last("date")).selectExpr(
        "date",
        "year(date) AS order_year",
        "month(date) AS order_month",
        "day(date) AS day",
        f"{month_name('date')} AS month_name",
        "quarter(date) AS quarter",
        "year(date) AS year",
        f"{weekday_name('date')} AS weekday",
    )
