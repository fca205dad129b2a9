-- uses: row_verdicts
SELECT table_name,
    count(*) AS input_rows,
    count(*) FILTER (reject_reason = 'duplicates') AS duplicate_rows,
    count(*) FILTER (reject_reason = 'nulls') AS null_rows,
    count(*) FILTER (reject_reason = 'duplicate_pk') AS duplicate_key_rows,
    count(*) FILTER (kept) AS kept_rows
FROM row_verdicts
GROUP BY ALL
