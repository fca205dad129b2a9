"""Marketplace source dataset definitions: columns, required columns, primary keys and types."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martwright.operators import ROW_NO
from martwright.operators.cleaning import ColumnTypes

# Columns that are typed at the source. All others are read as strings so that invalid values reach bronze unchanged.
SOURCE_TYPES = {
    ROW_NO: LongType(),
    "payment_sequential": IntegerType(),
    "payment_installments": IntegerType(),
    "changed_at": TimestampNTZType(),
}


def build_source_schema(columns: tuple[str, ...]) -> StructType:
    """Build the read schema for a source with the given columns."""
    return StructType(
        [StructField(name, SOURCE_TYPES.get(name, StringType())) for name in columns]
    )


@dataclass(frozen=True)
class Dataset:
    """A source table definition: expected columns, non-nullable columns and an optional primary key."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: str | None = None
    file_prefix: str = "raw_"

    @property
    def schema(self) -> StructType:
        return build_source_schema((ROW_NO, *self.columns))

    def path(self, data_dir: str) -> str:
        """Return this dataset's Parquet path within a directory of raw tables."""
        return f"{data_dir}/{self.file_prefix}{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


CUSTOMER_ATTRIBUTES = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)

# Attributes stored in the customer dimensions and tracked for change history.
TRACKED_ATTRIBUTES = ("customer_unique_id", "customer_city", "customer_state")

# The two "lenght" misspellings match the source product catalogue.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Column names, required columns and keys of the nine source datasets.
CUSTOMERS = Dataset(
    "customers",
    columns=("customer_id", *CUSTOMER_ATTRIBUTES),
    required=("customer_id", *CUSTOMER_ATTRIBUTES),
    key="customer_id",
)
GEOLOCATION = Dataset(
    "geolocation",
    columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    required=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
)
SELLERS = Dataset(
    "sellers",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    required=("seller_id", "seller_city", "seller_state"),
    key="seller_id",
)
ORDERS = Dataset(
    "orders",
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    key="order_id",
)
ORDER_ITEMS = Dataset(
    "order_items",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    required=("order_id", "product_id", "seller_id", "price", "freight_value"),
)
PRODUCTS = Dataset(
    "products",
    columns=("product_id", "product_category_name", *PRODUCT_MEASURES),
    required=("product_id",),
    key="product_id",
)
TRANSLATION = Dataset(
    "translation",
    columns=("product_category_name", "product_category_name_english"),
    required=("product_category_name", "product_category_name_english"),
)
PAYMENTS = Dataset(
    "payments",
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    required=("order_id", "payment_type", "payment_value"),
)
REVIEWS = Dataset(
    "reviews",
    columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    required=("review_id", "order_id", "review_score"),
    key="review_id",
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        CUSTOMERS,
        GEOLOCATION,
        SELLERS,
        ORDERS,
        ORDER_ITEMS,
        PRODUCTS,
        TRANSLATION,
        PAYMENTS,
        REVIEWS,
    )
}


def _build_change_feed(name: str, of: Dataset) -> Dataset:
    return Dataset(
        name,
        (*of.columns, "changed_at"),
        (*of.required, "changed_at"),
        of.key,
        file_prefix="",
    )


# Change feeds: the full record for each insert or update, with its effective timestamp.
CUSTOMER_UPDATES = _build_change_feed("customer_updates", of=CUSTOMERS)
ORDER_UPDATES = _build_change_feed("order_updates", of=ORDERS)

SILVER_TYPES = ColumnTypes(
    money=("price", "freight_value", "payment_value"),
    numbers=("review_score", "geolocation_lat", "geolocation_lng", *PRODUCT_MEASURES),
    times=("order_approved_at",),
)
