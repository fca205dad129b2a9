-- uses: dim_geolocation
WITH points (zip_code_prefix, lat, lng, city, state) AS (
    SELECT * FROM dim_geolocation WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY zip_code_prefix, city) AS city_uses,
        count(*) OVER (PARTITION BY zip_code_prefix, state) AS state_uses
    FROM points
)
SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng,
    first(city ORDER BY city_uses DESC, city) FILTER (city != '') AS city,
    first(state ORDER BY state_uses DESC, state) FILTER (state != '') AS state
FROM counted
GROUP BY ALL
