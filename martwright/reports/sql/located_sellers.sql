-- uses: unique_sellers, zip_centroids
SELECT seller_id, lat, lng
FROM unique_sellers
JOIN zip_centroids ON zip_code_prefix = repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix
