SELECT row_no, try_cast(regexp_extract(
    CASE WHEN COLUMNS('^order_') BETWEEN '1678' AND '2262' THEN COLUMNS('^order_') END,
    '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP)
FROM (
    SELECT row_no,

               regexp_replace(COLUMNS('timestamp|approved|date'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM raw_orders
)
