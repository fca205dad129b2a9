-- uses: silver_customers
SELECT * FROM silver_customers QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
