-- uses: unique_orders, customer_history_merge
SELECT order_id, o.customer_id, order_purchase_timestamp, version, customer_city, customer_state
FROM unique_orders o
LEFT JOIN customer_history_merge h
    ON h.customer_id = o.customer_id
    AND order_purchase_timestamp >= coalesce(effective_start_date, '-infinity')
    AND order_purchase_timestamp < coalesce(effective_end_date, 'infinity')
