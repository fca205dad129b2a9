-- uses: silver_cells
SELECT table_name, value AS key_value, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM silver_cells
WHERE table_name || '.' || column_name IN (
    'customers.customer_id', 'orders.order_id', 'products.product_id', 'sellers.seller_id', 'reviews.review_id')
GROUP BY ALL
HAVING count(*) > 1
