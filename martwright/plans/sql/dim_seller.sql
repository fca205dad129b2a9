-- uses: unique_sellers
SELECT seller_id, seller_city, seller_state FROM unique_sellers
