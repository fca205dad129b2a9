WITH kept AS (
    SELECT * FROM customer_updates
    WHERE customer_id IS NOT NULL
        AND customer_unique_id IS NOT NULL
        AND customer_zip_code_prefix IS NOT NULL
        AND customer_city IS NOT NULL
        AND customer_state IS NOT NULL
        AND changed_at IS NOT NULL
), trimmed AS (
    SELECT row_no, changed_at, regexp_replace(
        COLUMNS(* EXCLUDE (row_no, changed_at)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT *
FROM trimmed
