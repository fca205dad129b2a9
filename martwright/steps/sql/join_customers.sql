-- uses: silver_orders, silver_customers
SELECT customer_id, own.* EXCLUDE (customer_id), partner.* EXCLUDE (row_no, customer_id)
FROM silver_orders own LEFT JOIN silver_customers partner USING (customer_id)
