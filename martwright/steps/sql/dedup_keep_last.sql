SELECT * FROM raw_customers QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
