-- uses: silver_orders, silver_payments
SELECT order_id, own.* EXCLUDE (order_id), partner.* EXCLUDE (row_no, order_id)
FROM silver_orders own LEFT JOIN silver_payments partner USING (order_id)
