SELECT * FROM raw_products QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
