-- uses: silver_orders
SELECT order_id, order_purchase_timestamp AS date FROM silver_orders
