WITH kept AS (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
        AND customer_unique_id IS NOT NULL
        AND customer_zip_code_prefix IS NOT NULL
        AND customer_city IS NOT NULL
        AND customer_state IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY customer_id)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT *
FROM trimmed
