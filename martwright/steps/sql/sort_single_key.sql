-- uses: silver_orders
SELECT row_no, order_id, customer_id, order_purchase_timestamp
FROM silver_orders
ORDER BY order_purchase_timestamp NULLS LAST, row_no
