WITH kept AS (
    SELECT * FROM raw_reviews
    WHERE review_id IS NOT NULL
        AND order_id IS NOT NULL
        AND review_score IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, review_id, order_id,
    nullif(nullif(
        try_cast(regexp_extract(COLUMNS('review_score'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE),
        'infinity'), '-infinity') + 0,
    review_comment_title, review_comment_message,
    try_cast(regexp_extract(
        CASE WHEN COLUMNS('date|timestamp') BETWEEN '1678' AND '2262' THEN COLUMNS('date|timestamp') END,
        '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$') AS TIMESTAMP)
FROM trimmed
