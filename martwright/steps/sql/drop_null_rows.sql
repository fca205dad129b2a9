SELECT * FROM raw_payments WHERE (order_id || payment_type || payment_value) IS NOT NULL
