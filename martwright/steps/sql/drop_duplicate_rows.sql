SELECT * FROM raw_geolocation
QUALIFY row_no = min(row_no) OVER (
    PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
