SELECT row_no, try_cast(regexp_extract(
    regexp_replace(COLUMNS('price|freight'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2))
FROM raw_order_items
