WITH kept AS (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, product_id, product_category_name,
    nullif(nullif(
        try_cast(regexp_extract(COLUMNS('_(lenght|qty|g|cm)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE),
        'infinity'), '-infinity') + 0
FROM trimmed
