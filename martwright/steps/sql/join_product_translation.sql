-- uses: silver_products, silver_translation
SELECT product_category_name, own.* EXCLUDE (product_category_name), partner.* EXCLUDE (row_no, product_category_name)
FROM silver_products own LEFT JOIN silver_translation partner USING (product_category_name)
