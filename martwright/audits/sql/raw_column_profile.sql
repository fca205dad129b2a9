-- uses: raw_cells
WITH cells AS (
    SELECT *,
        regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS trimmed,
        count(value) OVER (PARTITION BY table_name, column_name, value) AS uses
    FROM raw_cells
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trimmed = '') AS blank_count,
    count(*) FILTER (trimmed NOT IN ('', value)) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    max(uses) AS top_count
FROM cells
GROUP BY ALL
