-- uses: silver_geolocation
SELECT DISTINCT * EXCLUDE (row_no) FROM silver_geolocation
