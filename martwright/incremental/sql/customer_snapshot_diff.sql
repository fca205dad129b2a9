-- uses: unique_customers, customer_upsert
WITH old AS (
    SELECT customer_id, column_name, old_value FROM unique_customers
    UNPIVOT (old_value FOR column_name IN (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
), new AS (
    SELECT customer_id, column_name, new_value FROM customer_upsert
    UNPIVOT (new_value FOR column_name IN (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
)
SELECT customer_id, column_name, if(old_value IS NULL, 'added', 'changed') AS change_type, old_value, new_value
FROM new LEFT JOIN old USING (customer_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
