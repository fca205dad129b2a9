-- uses: silver_orders
SELECT * FROM silver_orders QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
