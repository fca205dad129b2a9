-- uses: gold_cells
SELECT table_name,
    count(*) // count(DISTINCT column_name) AS row_count,
    count(DISTINCT column_name)::INTEGER AS column_count,
    count(*) - count(value) AS null_values
FROM gold_cells
GROUP BY ALL
