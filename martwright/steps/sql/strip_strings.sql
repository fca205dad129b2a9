SELECT row_no, regexp_replace(COLUMNS('_id$|_comment_'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
FROM raw_reviews
