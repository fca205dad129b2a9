-- uses: silver_orders, silver_customers
SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM (SELECT DISTINCT customer_id FROM silver_orders)
LEFT JOIN (SELECT * FROM silver_customers QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id))
    USING (customer_id)
