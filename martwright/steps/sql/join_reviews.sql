-- uses: silver_orders, silver_reviews
SELECT order_id, own.* EXCLUDE (order_id), partner.* EXCLUDE (row_no, order_id)
FROM silver_orders own LEFT JOIN silver_reviews partner USING (order_id)
