WITH kept AS (
    SELECT * FROM order_updates
    WHERE order_id IS NOT NULL
        AND customer_id IS NOT NULL
        AND order_status IS NOT NULL
        AND order_purchase_timestamp IS NOT NULL
        AND changed_at IS NOT NULL
), trimmed AS (
    SELECT row_no, changed_at, regexp_replace(
        COLUMNS(* EXCLUDE (row_no, changed_at)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, order_id, customer_id, order_status,
    try_cast(regexp_extract(
        CASE WHEN COLUMNS('timestamp|approved|date') BETWEEN '1678' AND '2262'
            THEN COLUMNS('timestamp|approved|date') END,
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP),
    changed_at
FROM trimmed
