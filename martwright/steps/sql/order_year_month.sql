-- uses: silver_orders
SELECT row_no, order_id, customer_id, order_purchase_timestamp,
    year(order_purchase_timestamp)::INTEGER AS order_year, month(order_purchase_timestamp)::INTEGER AS order_month
FROM silver_orders
