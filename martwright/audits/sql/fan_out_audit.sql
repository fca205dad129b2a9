-- uses: sales
WITH reported AS (
    SELECT order_id, count(*) AS sales_rows, coalesce(sum(total_sale), 0) AS reported_revenue FROM sales GROUP BY ALL
)
SELECT order_id, sales_rows, count(row_no) AS item_count, reported_revenue,
    coalesce(sum(price::DECIMAL(19, 2) + freight_value), 0) AS item_revenue,
    reported_revenue - item_revenue AS overstatement
FROM reported LEFT JOIN silver_order_items USING (order_id)
GROUP BY order_id, sales_rows, reported_revenue
HAVING sales_rows > item_count AND sales_rows > 1
