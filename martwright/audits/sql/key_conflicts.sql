-- uses: raw_cells, quarantine_rejects
WITH repeated AS (
    SELECT *, rtrim(table_name, 's') || '_id' AS key_column,
        max(value) FILTER (column_name = key_column) OVER (PARTITION BY table_name, row_no) AS key
    FROM raw_cells LEFT JOIN quarantine_rejects USING (table_name, row_no)
    WHERE table_name IN ('customers', 'orders', 'products', 'sellers', 'reviews')
), variants AS (
    SELECT table_name, column_name, key, count(DISTINCT [value]) FILTER (reject_reason = 'duplicate_pk') AS spellings
    FROM repeated
    WHERE column_name != key_column
    GROUP BY ALL
)
SELECT table_name, column_name,
    count(*) FILTER (spellings > 1) AS conflicting_keys, count(*) FILTER (spellings > 0) AS repeated_keys
FROM variants
GROUP BY ALL
