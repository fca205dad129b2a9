-- uses: join_products, silver_translation
SELECT product_category_name, item.row_no, product_id, product_category_name_english
FROM join_products item LEFT JOIN silver_translation USING (product_category_name)
