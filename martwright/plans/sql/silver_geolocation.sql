WITH kept AS (
    SELECT * FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL
        AND geolocation_lat IS NOT NULL
        AND geolocation_lng IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
), trimmed AS (
    SELECT row_no, regexp_replace(
        COLUMNS(* EXCLUDE (row_no)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    FROM kept
)
SELECT row_no, geolocation_zip_code_prefix,
    nullif(nullif(
        try_cast(regexp_extract(COLUMNS('_(lat|lng)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE),
        'infinity'), '-infinity') + 0,
    geolocation_city, geolocation_state
FROM trimmed
