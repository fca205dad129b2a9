-- uses: unique_orders, unique_customers, unique_reviews, silver_order_items, silver_payments
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp,
    (SELECT count(*) FROM silver_order_items i WHERE i.order_id = o.order_id) AS item_count,
    (SELECT coalesce(sum(price::DECIMAL(19, 2) + freight_value), 0) FROM silver_order_items i
        WHERE i.order_id = o.order_id) AS order_value,
    (SELECT coalesce(sum(payment_value), 0) FROM silver_payments p WHERE p.order_id = o.order_id) AS paid_value,
    (SELECT avg(r.review_score) FROM unique_reviews r WHERE r.order_id = o.order_id) AS review_score,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::BIGINT
        AS delivery_days,
    order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
FROM unique_orders o LEFT JOIN unique_customers USING (customer_id)
