-- uses: silver_orders
SELECT row_no, order_id, customer_id, order_purchase_timestamp,
    lead(order_purchase_timestamp) OVER customer AS effective_end_date
FROM silver_orders
WINDOW customer AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, row_no)
