SELECT * FROM raw_order_items WHERE (order_id || product_id || seller_id || price || freight_value) IS NULL
