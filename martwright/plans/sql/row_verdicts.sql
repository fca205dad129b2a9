WITH delivered (table_name, row_no, content, key, complete) AS (
    SELECT 'customers', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), customer_id,
        (customer_id || customer_unique_id || customer_zip_code_prefix || customer_city || customer_state) IS NOT NULL
    FROM raw_customers
    UNION ALL
    SELECT 'geolocation', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), NULL,
        (geolocation_zip_code_prefix || geolocation_lat || geolocation_lng) IS NOT NULL
    FROM raw_geolocation
    UNION ALL
    SELECT 'sellers', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), seller_id,
        (seller_id || seller_city || seller_state) IS NOT NULL
    FROM raw_sellers
    UNION ALL
    SELECT 'orders', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), order_id,
        (order_id || customer_id || order_status || order_purchase_timestamp) IS NOT NULL
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), NULL,
        (order_id || product_id || seller_id || price || freight_value) IS NOT NULL
    FROM raw_order_items
    UNION ALL
    SELECT 'products', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), product_id,
        (product_id) IS NOT NULL
    FROM raw_products
    UNION ALL
    SELECT 'translation', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), NULL,
        (product_category_name || product_category_name_english) IS NOT NULL
    FROM raw_translation
    UNION ALL
    SELECT 'payments', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), NULL,
        (order_id || payment_type || payment_value) IS NOT NULL
    FROM raw_payments
    UNION ALL
    SELECT 'reviews', row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_no)))), review_id,
        (review_id || order_id || review_score) IS NOT NULL
    FROM raw_reviews
), copies AS (
    SELECT *, row_no > min(row_no) OVER (PARTITION BY table_name, content) AS is_copy FROM delivered
), keys AS (
    SELECT *,
        key IS NOT NULL AND count(*) OVER survivors > 1 AS key_repeats,
        key IS NULL OR row_no = min(row_no) OVER survivors AS first_of_key
    FROM copies
    WINDOW survivors AS (PARTITION BY table_name, is_copy, complete, key)
)
SELECT table_name, row_no,
    CASE WHEN is_copy THEN 'duplicates' WHEN NOT complete THEN 'nulls' WHEN key_repeats THEN 'duplicate_pk' END
        AS reject_reason,
    NOT is_copy AND complete AND first_of_key AS kept
FROM keys
