-- uses: silver_order_items, silver_products
SELECT product_id, own.* EXCLUDE (product_id), partner.* EXCLUDE (row_no, product_id)
FROM silver_order_items own LEFT JOIN silver_products partner USING (product_id)
