-- uses: silver_cells
SELECT table_name, column_name, value AS key_value, count(*) AS row_count
FROM silver_cells cell
JOIN (VALUES
    ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'), ('payments', 'order_id', 'orders'),
    ('reviews', 'order_id', 'orders'), ('order_items', 'product_id', 'products'),
    ('order_items', 'seller_id', 'sellers'), ('products', 'product_category_name', 'translation')
) AS links (table_name, column_name, partner) USING (table_name, column_name)
WHERE value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM silver_cells other
    WHERE other.table_name = partner AND other.column_name = cell.column_name AND other.value = cell.value)
GROUP BY ALL
