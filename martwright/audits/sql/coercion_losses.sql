-- uses: raw_cells, silver_cells
SELECT table_name, row_no, column_name, raw_cells.value AS raw_value,
    column_name IN (
        'geolocation_lat', 'geolocation_lng', 'order_purchase_timestamp', 'price', 'freight_value', 'payment_value',
        'review_score') AS is_required
FROM raw_cells JOIN silver_cells USING (table_name, row_no, column_name)
WHERE raw_cells.value IS NOT NULL AND silver_cells.value IS NULL
