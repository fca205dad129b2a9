WITH kept AS (
    SELECT * FROM raw_translation
    WHERE product_category_name IS NOT NULL
        AND product_category_name_english IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_category_name, product_category_name_english)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT *
FROM trimmed
