-- uses: unique_orders, silver_order_items, dim_product
WITH items AS (
    SELECT year(order_purchase_timestamp)::INTEGER AS order_year,
        month(order_purchase_timestamp)::INTEGER AS order_month,
        coalesce(product_category_name_english, 'unknown') AS category,
        order_id, price::DECIMAL(19, 2) + freight_value AS amount
    FROM silver_order_items JOIN unique_orders USING (order_id) LEFT JOIN dim_product USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT (3 - grouping(order_year) - grouping(order_month) - grouping(category))::INTEGER AS detail_level,
    order_year, order_month, category,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS revenue
FROM items
GROUP BY ROLLUP (order_year, order_month, category)
