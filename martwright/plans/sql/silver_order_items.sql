WITH kept AS (
    SELECT * FROM raw_order_items
    WHERE order_id IS NOT NULL
        AND product_id IS NOT NULL
        AND seller_id IS NOT NULL
        AND price IS NOT NULL
        AND freight_value IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, order_id, order_item_id, product_id, seller_id,
    try_cast(regexp_extract(
        CASE WHEN COLUMNS('date') BETWEEN '1678' AND '2262' THEN COLUMNS('date') END,
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP),
    try_cast(regexp_extract(COLUMNS('price|freight'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2))
FROM trimmed
