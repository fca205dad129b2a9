"""The wide sales table: orders joined with customers, items, payments, reviews, products and sellers.

Items, payments and reviews are all joined on ``order_id`` alone, so the joins fan out: two items and two
payments produce four sales rows, and sums over those rows double-count each item. This is the grain the
warehouse publishes. See ``martwright.reports.orders`` for an order-grain fact table without double counting.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from martwright.datasets import DATASETS
from martwright.functions.dates import elapsed
from martwright.functions.expressions import column_list, aliased_columns, quoted
from martwright.operators import ROW_NO
from martwright.operators.joins import (
    DetailTable,
    join_details,
    lookup,
    lookup_each,
    prefilter_for_join,
)
from martwright.operators.windows import (
    SLICE,
    WindowFunction,
    SlicedWindow,
    row_number,
    running_sum,
    with_window_columns,
)
from martwright.plans.silver import Silver
from martwright.session import map_concurrently, run_concurrently
from martwright.storage.scratch import materialize

SALES_INPUTS = (
    "orders",
    "customers",
    "order_items",
    "payments",
    "reviews",
    "products",
    "sellers",
    "translation",
)

# Sort key for sales rows: the source row number from each input table, in order of precedence.
SALES_ORDER = tuple(f"{name}_{ROW_NO}" for name in SALES_INPUTS)

_ORDER_JOIN_KEYS = {
    "customers": "customer_id",
    "order_items": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
}
_LINE_ORDER = (
    "order_items_row_no",
    "products_row_no",
    "sellers_row_no",
    "translation_row_no",
)
_WEIGHTED_SALES_KEYS = (
    "order_id",
    "customer_id",
    "customer_state",
    "product_id",
    "seller_id",
)

TOTAL_SALE = "price + freight_value"
PURCHASE_MONTH = (
    "year(order_purchase_timestamp) AS order_year",
    "month(order_purchase_timestamp) AS order_month",
)
DELIVERY_DAYS = elapsed(
    "day", "order_purchase_timestamp", "order_delivered_customer_date"
)


def build_sales(silver: Silver, orders: DataFrame | None = None) -> DataFrame:
    """Join the eight silver tables and derive each row's sale amount, purchase month and delivery time.

    Unmatched keys produce nulls and duplicate keys fan out. Customers, products and sellers are looked up
    before the joins on ``order_id``, so the fanned-out rows are never shuffled. If provided, ``orders``
    overrides the silver orders table.
    """
    tables = _inputs(silver, orders)
    joined = join_details(
        _with_customers(tables, silver),
        _build_detail_tables(tables, silver),
        "order_id",
    )
    return joined.selectExpr(*_sales_columns(tables))


def build_running_sales(silver: Silver) -> DataFrame:
    """Build the sales table with running totals, without materializing or shuffling the fanned-out rows.

    Equivalent to :func:`build_sales` followed by :func:`with_running_totals`, but the windows run before the
    join, over each customer's orders and each order's lines, payments and reviews. A line is an item joined
    with its product, seller and translation; duplicate keys in those tables give an item multiple variants.
    An order's rows are the Cartesian product of its lines, payments and reviews, so each row's rank and
    running total can be derived from their positions.
    """
    tables = _inputs(silver)
    items, payments, reviews = _build_detail_tables(tables, silver)
    orders, *details = run_concurrently(
        items.rows.sparkSession,
        lambda: _build_order_offsets(tables, silver),
        lambda: _with_line_offsets(items),
        lambda: _number_detail_rows(payments, "_payment"),
        lambda: _number_detail_rows(reviews, "_review"),
    )
    pair_offset = "(coalesce(_payment, 1) - 1) * _reviews + coalesce(_review, 1) - 1"
    rank_in_item = f"(({pair_offset}) * coalesce(_variants, 1) + coalesce(_variant, 1))"
    rank = f"_rows_before + coalesce(_lines_before, 0) * _pairs + {rank_in_item}"
    running_total = (
        f"_sales_before + _amount_before * _pairs + {rank_in_item} * ({TOTAL_SALE})"
    )
    return join_details(orders, details, "order_id").selectExpr(
        *_sales_columns(tables),
        f"{rank} AS customer_order_rank",
        f"cast({running_total} AS decimal(38,2)) AS running_customer_sales",
    )


def build_weighted_sales(silver: Silver) -> DataFrame:
    """Build a weighted sales table for aggregation, avoiding the payment and review fan-out.

    Each row represents ``copies`` sales rows; ``score_count`` and ``score_sum`` hold the count and sum of their
    review scores. Cost scales with the sum of the item, payment and review counts rather than their product.
    """
    tables = _inputs(silver)
    payments = (
        tables["payments"]
        .groupBy("order_id")
        .agg(*aliased_columns(payments="count(*)"))
    )
    review_aggs = aliased_columns(
        reviews="count(*)", scores="count(review_score)", points="sum(review_score)"
    )
    reviews = tables["reviews"].groupBy("order_id").agg(*review_aggs)
    orders = (
        _with_customers(tables, silver)
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return join_details(orders, [_enrich_items(tables, silver)], "order_id").selectExpr(
        *_WEIGHTED_SALES_KEYS,
        f"{TOTAL_SALE} AS total_sale",
        "coalesce(payments, 1) * coalesce(reviews, 1) AS copies",
        "coalesce(payments, 1) * scores AS score_count",
        "coalesce(payments, 1) * points AS score_sum",
    )


def with_unit_weights(sales: DataFrame) -> DataFrame:
    """Convert existing sales rows to the :func:`build_weighted_sales` schema, each with a weight of 1."""
    weights = (
        "1L AS copies",
        "bigint(review_score IS NOT NULL) AS score_count",
        "review_score AS score_sum",
    )
    return sales.selectExpr(*_WEIGHTED_SALES_KEYS, "total_sale", *weights)


def materialize_sales(
    silver: Silver, columns: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the sales table for reuse, optionally keeping only ``columns`` and the sort key."""
    sales = build_sales(silver)
    return materialize(
        sales.select(*columns, *SALES_ORDER) if columns else sales, "sales"
    )


def filter_inputs_by_orders(silver: Silver, orders: DataFrame) -> Silver:
    """Filter the sales inputs to a materialized batch of orders, reducing shuffle volume for small batches."""
    scans = {name: silver.scan(name) for name in SALES_INPUTS if name != "orders"}
    tables = {name: silver.rows(name) for name in scans}
    for name, join_key in _ORDER_JOIN_KEYS.items():
        candidates, _ = prefilter_for_join(tables[name], orders.select(join_key))
        matched = lookup(
            candidates,
            orders.select(join_key).distinct(),
            join_key,
            "inner",
            like=scans[name],
        )
        tables[name] = matched.selectExpr(*map(quoted, tables[name].columns))
    return Silver({"orders": orders, **tables}, scans)


def build_key_only_dimensions(silver: Silver) -> dict[str, DataFrame]:
    """Build minimal customer, product, seller and translation tables for queries that need none of their attributes.

    In those queries, the tables affect sales only through fan-out on duplicate keys. Keeping just those keys,
    once per match, produces the same sales rows and usually makes the tables small enough to broadcast.
    """
    translation = silver.rows("translation")
    category_key = "product_category_name"
    tables = {name: silver.rows(name) for name in ("customers", "products", "sellers")}
    tables["products"] = lookup(
        tables["products"],
        translation.select(category_key),
        category_key,
        like=silver.scan("products"),
    )

    def materialize_duplicate_keys(name: str) -> DataFrame:
        key = DATASETS[name].key
        counts = (
            tables[name]
            .groupBy(key)
            .agg(*aliased_columns(copies=f"count({key})"))
            .filter("copies > 1")
        )
        return materialize(
            counts.selectExpr(f"explode(sequence(1L, copies)) AS {ROW_NO}", key),
            f"repeated-{name}",
        )

    return {
        **map_concurrently(
            translation.sparkSession, materialize_duplicate_keys, tables
        ),
        "translation": translation.filter("false"),
    }


def override_inputs(silver: Silver, **tables: DataFrame) -> Silver:
    """Return the sales inputs, with the given materialized tables replacing those of the same name."""
    scans = {name: silver.scan(name) for name in SALES_INPUTS if name not in tables}
    return Silver({name: silver.rows(name) for name in scans} | tables, scans)


def with_running_totals(sales: DataFrame) -> DataFrame:
    """Add a per-customer row number and running total to materialized sales, ordered by ``SALES_ORDER``.

    The running total is null on rows with a null amount and resumes on subsequent rows.
    """
    windowed = with_window_columns(
        sales,
        ["customer_id"],
        SALES_ORDER,
        _rank=row_number(),
        _sum=running_sum("total_sale"),
    )
    return windowed.selectExpr(
        *map(quoted, sales.columns),
        "_rank AS customer_order_rank",
        "cast(if(total_sale IS NULL, NULL, _sum) AS decimal(38,2)) AS running_customer_sales",
    )


def _inputs(silver: Silver, orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """Return the eight input tables, prefixing row number columns and conflicting extra columns with the table name."""
    reserved_names = {
        ROW_NO,
        "total_sale",
        "order_year",
        "order_month",
        "delivery_days",
    }
    reserved_names.update(
        column for name in SALES_INPUTS for column in DATASETS[name].columns
    )
    tables = {}
    for name in SALES_INPUTS:
        df = orders if name == "orders" and orders is not None else silver.rows(name)
        extra_columns = [
            column for column in df.columns if column not in DATASETS[name].columns
        ]
        tables[name] = df.withColumnsRenamed(
            {
                column: f"{name}_{column}"
                for column in extra_columns
                if column in reserved_names
            }
        )
        reserved_names.update(extra_columns)
    return tables


def _sales_columns(tables: dict[str, DataFrame]) -> list[str]:
    source_columns = dict.fromkeys(
        name for df in tables.values() for name in df.columns if name not in SALES_ORDER
    )
    derived_columns = (
        f"{TOTAL_SALE} AS total_sale",
        *PURCHASE_MONTH,
        f"{DELIVERY_DAYS} AS delivery_days",
    )
    return [*map(quoted, source_columns), *derived_columns, *SALES_ORDER]


def _build_detail_tables(
    tables: dict[str, DataFrame], silver: Silver
) -> list[DetailTable]:
    return [
        _enrich_items(tables, silver),
        DetailTable(
            tables["payments"], "payments_row_no", like=silver.scan("payments")
        ),
        DetailTable(tables["reviews"], "reviews_row_no", like=silver.scan("reviews")),
    ]


def _build_order_offsets(tables: dict[str, DataFrame], silver: Silver) -> DataFrame:
    """Join orders to customers and add the count and total amount of the customer's preceding sales rows.

    ``_pairs`` is the fan-out factor for each line: the number of payment-review combinations in its order.
    """
    key_only_silver = override_inputs(silver, **build_key_only_dimensions(silver))
    order_stats = tables["orders"]
    for df, aggs in (
        (
            _enrich_items(_inputs(key_only_silver), key_only_silver).rows,
            aliased_columns(_lines="count(*)", _amount=f"sum({TOTAL_SALE})"),
        ),
        (tables["payments"], aliased_columns(_payments="count(*)")),
        (tables["reviews"], aliased_columns(_reviews="count(*)")),
    ):
        order_stats = order_stats.join(
            df.groupBy("order_id").agg(*aggs), "order_id", "left"
        )
    order_stats = order_stats.fillna(
        {"_lines": 1, "_amount": 0, "_payments": 1, "_reviews": 1}
    )
    order_stats = order_stats.selectExpr(
        "* EXCEPT (_payments)", "_payments * _reviews AS _pairs"
    )

    orders_scan = silver.scan("orders").withColumnRenamed(ROW_NO, "orders_row_no")
    window = SlicedWindow(
        _with_customers({**tables, "orders": order_stats}, silver),
        ["customer_id"],
        SALES_ORDER[:2],
        orders_scan,
    )
    windowed = window.add(
        window.rows,
        _rows=running_sum("_lines * _pairs"),
        _sales=running_sum("_amount * _pairs"),
    )
    return windowed.drop(SLICE).selectExpr(
        "*",
        "_rows - _lines * _pairs AS _rows_before",
        "_sales - _amount * _pairs AS _sales_before",
    )


def _with_line_offsets(items: DetailTable) -> DetailTable:
    """Add each line's variant number within its item, and the line count and total amount of preceding items."""
    lines = _apply_order_window(
        items, _LINE_ORDER, _line=row_number(), _so_far=running_sum(TOTAL_SALE)
    )
    # An item never spans multiple slices of its order, so these windows need no additional shuffle.
    partition_keys = column_list(
        [name for name in ("order_id", SLICE, items.spread_by) if name in lines.columns]
    )
    variants = lines.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {column_list(_LINE_ORDER[1:])}) AS _variant",
        f"count(*) OVER (PARTITION BY {partition_keys}) AS _variants",
    )
    offset_exprs = (
        "_line - _variant AS _lines_before",
        f"_so_far - _variant * ({TOTAL_SALE}) AS _amount_before",
    )
    return replace(items, rows=variants.drop(SLICE).selectExpr("*", *offset_exprs))


def _number_detail_rows(details: DetailTable, output_column: str) -> DetailTable:
    return replace(
        details,
        rows=_apply_order_window(
            details, [details.spread_by], **{output_column: row_number()}
        ).drop(SLICE),
    )


def _apply_order_window(
    details: DetailTable, order_by: Sequence[str], **window_functions: WindowFunction
) -> DataFrame:
    window = SlicedWindow(
        details.rows,
        ["order_id"],
        order_by,
        details.like.withColumnRenamed(ROW_NO, order_by[0]),
    )
    return window.add(window.rows, **window_functions)


def _with_customers(tables: dict[str, DataFrame], silver: Silver) -> DataFrame:
    orders = tables["orders"]
    customers = tables["customers"]
    return lookup(
        orders,
        customers,
        "customer_id",
        spread_by=["orders_row_no"],
        like=silver.scan("orders"),
    )


def _enrich_items(tables: dict[str, DataFrame], silver: Silver) -> DetailTable:
    """Enrich order items with products, sellers and English category names."""
    products = lookup(
        tables["products"],
        tables["translation"],
        "product_category_name",
        spread_by=["products_row_no"],
        like=silver.scan("products"),
    )
    scan = silver.scan("order_items")
    row_no_column = "order_items_row_no"
    dimensions = {"product_id": products, "seller_id": tables["sellers"]}
    return DetailTable(
        lookup_each(
            tables["order_items"], dimensions, spread_by=[row_no_column], like=scan
        ),
        row_no_column,
        like=scan,
    )
