"""The gold layer: the ten tables of the star schema, all built from the same silver tables."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from martwright.datasets import TRACKED_ATTRIBUTES
from martwright.plans import dimensions, facts
from martwright.plans.sales import with_unit_weights, materialize_sales
from martwright.plans.schemas import GOLD_TABLES
from martwright.plans.silver import Silver
from martwright.session import map_concurrently, run_concurrently
from martwright.storage.commits import WrittenTable
from martwright.storage.layers import Layer

CUSTOMER_DIMENSIONS = ("dim_customer", "dim_customer_history")

_SALES_COLUMNS = (*GOLD_TABLES["fact_sales"].columns, *TRACKED_ATTRIBUTES)
_BUILDERS_FROM_SILVER = {
    "dim_customer": dimensions.customer_dimension,
    "dim_product": dimensions.product_dimension,
    "dim_seller": dimensions.seller_dimension,
    "dim_geolocation": dimensions.geolocation_dimension,
    "dim_date": dimensions.date_dimension,
    "fact_reviews": facts.review_fact,
}
_BUILDERS_FROM_SALES = {
    "dim_customer_history": dimensions.customer_history,
    "fact_sales": facts.sales_fact,
    "revenue_mart": lambda sales: facts.revenue_by_state(
        facts.aggregate_revenue(with_unit_weights(sales))
    ),
    "kpi_summary": lambda sales: facts.compute_kpis(with_unit_weights(sales)),
}


def build_gold_table(
    name: str, silver: Silver, sales: DataFrame | None = None
) -> DataFrame:
    """Build one gold table from the silver tables or materialized sales, conformed to its declared schema."""
    df = (
        _BUILDERS_FROM_SILVER[name](silver)
        if name in _BUILDERS_FROM_SILVER
        else _BUILDERS_FROM_SALES[name](sales)
    )
    return GOLD_TABLES[name].conform(df)


def build_star_schema(silver: Silver) -> dict[str, DataFrame]:
    """Build all ten gold tables. The sales join is materialized once for the four that depend on it."""
    sales = materialize_sales(silver, _SALES_COLUMNS)
    return map_concurrently(
        sales.sparkSession,
        lambda name: build_gold_table(name, silver, sales),
        GOLD_TABLES,
    )


def write_gold(
    spark: SparkSession, layer: Layer, silver: Silver
) -> dict[str, WrittenTable]:
    """Overwrite the gold layer. Tables that do not depend on sales are written concurrently with the sales join."""

    def write_from_sales() -> dict[str, WrittenTable]:
        sales = materialize_sales(silver, _SALES_COLUMNS)
        return layer.write(
            _BUILDERS_FROM_SALES, lambda name: build_gold_table(name, silver, sales)
        )

    write_results = run_concurrently(
        spark,
        write_from_sales,
        lambda: layer.write(
            _BUILDERS_FROM_SILVER, lambda name: build_gold_table(name, silver)
        ),
    )
    written_tables = ChainMap(*write_results)
    return layer.publish({name: written_tables[name] for name in GOLD_TABLES})
