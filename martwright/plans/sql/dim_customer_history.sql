-- uses: sales
SELECT customer_id, customer_unique_id, customer_city, customer_state, order_purchase_timestamp,
    order_purchase_timestamp AS effective_start_date,
    (row_number() OVER customer)::INTEGER AS version,
    lead(order_purchase_timestamp) OVER customer AS effective_end_date,
    lead(order_purchase_timestamp) OVER customer IS NULL AS is_current
FROM sales
WINDOW customer AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, sales_no)
