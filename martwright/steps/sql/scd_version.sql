-- uses: silver_orders
SELECT row_no, order_id, customer_id, order_purchase_timestamp, (row_number() OVER customer)::INTEGER AS version
FROM silver_orders
WINDOW customer AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, row_no)
