-- uses: gold_cells
WITH texts AS (
    SELECT *, CASE
        WHEN ends_with(column_name, '_id') THEN 64
        WHEN ends_with(column_name, '_city') OR starts_with(column_name, 'product_category_name') THEN 128
        WHEN ends_with(column_name, '_state') THEN 8
        WHEN column_name IN ('geolocation_zip_code_prefix', 'month_name', 'weekday') THEN 16
        WHEN column_name = 'payment_type' THEN 32
    END AS declared
    FROM gold_cells
), keys AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, value) AS uses
    FROM gold_cells
    WHERE table_name || '.' || column_name IN (
        'dim_customer.customer_id', 'dim_product.product_id', 'dim_seller.seller_id', 'dim_date.date',
        'fact_reviews.review_id')
)
SELECT table_name, column_name, 'too_long' AS rule, count(*) FILTER (length(value) > declared) AS violations
FROM texts WHERE declared IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'null_key', count(*) FILTER (value IS NULL) FROM keys GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'repeated_key', count(*) FILTER (uses > 1) FROM keys GROUP BY ALL
