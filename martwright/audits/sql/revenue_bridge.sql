-- uses: coerce_numerics, reject_null_rows, sales
WITH amounts (step_no, step, amount) AS (
    SELECT 1, 'delivered', price::DECIMAL(19, 2) + freight_value FROM coerce_numerics
    UNION ALL
    SELECT 2, 'complete', price::DECIMAL(19, 2) + freight_value
    FROM coerce_numerics ANTI JOIN reject_null_rows USING (row_no)
    UNION ALL
    SELECT 3, 'without_repeats', price::DECIMAL(19, 2) + freight_value FROM silver_order_items
    UNION ALL
    SELECT 4, 'of_known_orders', price::DECIMAL(19, 2) + freight_value
    FROM silver_order_items SEMI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 5, 'in_sales_table', total_sale FROM sales WHERE product_id IS NOT NULL
)
SELECT step_no, step, count(*) AS item_rows, coalesce(sum(amount), 0) AS amount FROM amounts GROUP BY ALL
