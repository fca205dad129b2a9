-- uses: silver_products
SELECT * FROM silver_products QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
