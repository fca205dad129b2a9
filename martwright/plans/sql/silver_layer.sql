-- uses: silver_cells
SELECT table_name, column_name,
    count(*) AS row_count, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM silver_cells
GROUP BY ALL
