-- uses: located_sellers
WITH compared AS (
    SELECT zip_code_prefix, seller_id,
        2 * 6371 * asin(sqrt(
            sin(radians(s.lat - z.lat) / 2) ^ 2
            + cos(radians(z.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - z.lng) / 2) ^ 2)) AS km
    FROM zip_centroids z LEFT JOIN located_sellers s ON s.lat BETWEEN z.lat - 1 AND z.lat + 1
)
SELECT zip_code_prefix, count(*) FILTER (km <= 50) AS sellers_nearby,
    first(seller_id ORDER BY km, seller_id) FILTER (km <= 50) AS nearest_seller_id,
    min(km) FILTER (km <= 50) AS nearest_km
FROM compared
GROUP BY ALL
