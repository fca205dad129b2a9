-- uses: silver_order_items, unique_orders, unique_customers, located_sellers
SELECT order_id, seller_id, count(*) AS item_count, coalesce(sum(freight_value), 0) AS freight,
    2 * 6371 * asin(sqrt(
        sin(radians(c.lat - s.lat) / 2) ^ 2
        + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ^ 2)) AS distance_km
FROM silver_order_items
LEFT JOIN located_sellers s USING (seller_id)
LEFT JOIN unique_orders USING (order_id)
LEFT JOIN unique_customers USING (customer_id)
LEFT JOIN zip_centroids c
    ON zip_code_prefix = repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
GROUP BY ALL
