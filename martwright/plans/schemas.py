"""Warehouse table schemas: columns, data types, varchar lengths and primary keys."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Shared column types. Varchar lengths are measured in code points.
ID = "varchar(64)"
CITY = CATEGORY = "varchar(128)"
STATE = "varchar(8)"
ZIP_PREFIX = CALENDAR_NAME = "varchar(16)"
PAYMENT_TYPE = "varchar(32)"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


@dataclass(frozen=True)
class TableSchema:
    """An ordered mapping of column names to data types, with an optional primary key."""

    columns: Mapping[str, str]
    key: str | None = None

    @property
    def text_lengths(self) -> dict[str, int]:
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", data_type)
            for name, data_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order. Strings are never truncated to their varchar length."""
        types = {**self.columns, **dict.fromkeys(self.text_lengths, "string")}
        return df.selectExpr(
            *(
                f"cast({name} AS {data_type}) AS {name}"
                for name, data_type in types.items()
            )
        )


_CUSTOMER_COLUMNS = {
    "customer_id": ID,
    "customer_unique_id": ID,
    "customer_city": CITY,
    "customer_state": STATE,
}

GOLD_TABLES = {
    "dim_customer": TableSchema(_CUSTOMER_COLUMNS, key="customer_id"),
    "dim_customer_history": TableSchema(
        {
            **_CUSTOMER_COLUMNS,
            "order_purchase_timestamp": TIMESTAMP,
            "effective_start_date": TIMESTAMP,
            "version": "int",
            "effective_end_date": TIMESTAMP,
            "is_current": "boolean",
        }
    ),
    "dim_product": TableSchema(
        {
            "product_id": ID,
            "product_category_name": CATEGORY,
            "product_category_name_english": CATEGORY,
            "product_weight_g": "double",
            "product_length_cm": "double",
            "product_height_cm": "double",
            "product_width_cm": "double",
        },
        key="product_id",
    ),
    "dim_seller": TableSchema(
        {"seller_id": ID, "seller_city": CITY, "seller_state": STATE}, key="seller_id"
    ),
    "dim_geolocation": TableSchema(
        {
            "geolocation_zip_code_prefix": ZIP_PREFIX,
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": CITY,
            "geolocation_state": STATE,
        }
    ),
    "dim_date": TableSchema(
        {
            "date": TIMESTAMP,
            "order_year": "int",
            "order_month": "int",
            "day": "int",
            "month_name": CALENDAR_NAME,
            "quarter": "int",
            "year": "int",
            "weekday": CALENDAR_NAME,
        },
        key="date",
    ),
    "fact_sales": TableSchema(
        {
            "order_id": ID,
            "customer_id": ID,
            "product_id": ID,
            "seller_id": ID,
            "payment_type": PAYMENT_TYPE,
            "payment_value": MONEY,
            "price": MONEY,
            "freight_value": MONEY,
            "total_sale": "decimal(19,2)",
            "review_score": "double",
            "order_purchase_timestamp": TIMESTAMP,
            "delivery_days": "bigint",
        }
    ),
    "fact_reviews": TableSchema(
        {
            "review_id": ID,
            "order_id": ID,
            "review_score": "double",
            "review_creation_date": TIMESTAMP,
            "review_answer_timestamp": TIMESTAMP,
        },
        key="review_id",
    ),
    "revenue_mart": TableSchema(
        {
            "customer_state": STATE,
            "total_orders": "bigint",
            "total_revenue": MONEY_TOTAL,
            "average_order_value": "double",
        }
    ),
    "kpi_summary": TableSchema(
        {
            "total_customers": "bigint",
            "total_orders": "bigint",
            "total_products": "bigint",
            "total_sellers": "bigint",
            "total_revenue": MONEY_TOTAL,
            "average_order_value": "double",
            "average_review_score": "double",
        }
    ),
}

RUN_LEDGER = TableSchema(
    {
        "run_id": ID,
        "job_name": "varchar(128)",
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
        "duration_seconds": "double",
        "status": "varchar(32)",
        "records_processed": "bigint",
        "records_rejected": "bigint",
        "gold_tables_created": "string",
    }
)
