-- uses: silver_sellers
SELECT * FROM silver_sellers QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
