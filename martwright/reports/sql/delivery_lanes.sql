-- uses: dim_seller, silver_order_items, fact_orders
SELECT seller_state, customer_state, count(*) AS shipments, avg(delivery_days) AS average_days,
    list(delivery_days ORDER BY delivery_days)[(count(*) + 1) // 2] AS median_days,
    list(delivery_days ORDER BY delivery_days)[(9 * count(*) + 9) // 10] AS p90_days,
    avg(is_late::INTEGER) AS late_share
FROM (SELECT DISTINCT order_id, seller_id FROM silver_order_items)
JOIN dim_seller USING (seller_id)
JOIN fact_orders USING (order_id)
WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY ALL
