-- uses: silver_order_items, silver_sellers
SELECT seller_id, own.* EXCLUDE (seller_id), partner.* EXCLUDE (row_no, seller_id)
FROM silver_order_items own LEFT JOIN silver_sellers partner USING (seller_id)
