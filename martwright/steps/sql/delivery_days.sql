-- uses: silver_orders
SELECT row_no, order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::BIGINT
        AS delivery_days
FROM silver_orders
