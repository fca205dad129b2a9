WITH kept AS (
    SELECT * FROM raw_payments
    WHERE order_id IS NOT NULL
        AND payment_type IS NOT NULL
        AND payment_value IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
), trimmed AS (
    SELECT row_no, payment_sequential, payment_installments, regexp_replace(
        COLUMNS(* EXCLUDE (row_no, payment_sequential, payment_installments)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, order_id, payment_sequential, payment_type, payment_installments,
    try_cast(regexp_extract(COLUMNS('payment_value'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2))
FROM trimmed
