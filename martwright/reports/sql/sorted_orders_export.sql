-- uses: silver_orders
SELECT row_number() OVER (ORDER BY customer_id, order_purchase_timestamp NULLS LAST, row_no) AS sort_position,
    row_no, customer_id, order_id, order_purchase_timestamp
FROM silver_orders
