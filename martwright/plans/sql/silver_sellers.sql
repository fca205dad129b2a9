WITH kept AS (
    SELECT * FROM raw_sellers
    WHERE seller_id IS NOT NULL
        AND seller_city IS NOT NULL
        AND seller_state IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT *
FROM trimmed
