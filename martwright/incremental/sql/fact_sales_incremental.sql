-- uses: order_upsert, silver_customers, silver_order_items, silver_payments, silver_reviews
-- uses: silver_products, silver_sellers, silver_translation
SELECT o.order_id, o.customer_id, i.product_id, i.seller_id, payment_type, payment_value, price, freight_value,
    price::DECIMAL(19, 2) + freight_value AS total_sale, review_score, order_purchase_timestamp,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::BIGINT
        AS delivery_days
FROM order_upsert o
LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
LEFT JOIN silver_order_items i ON i.order_id = o.order_id
LEFT JOIN silver_payments y ON y.order_id = o.order_id
LEFT JOIN silver_reviews r ON r.order_id = o.order_id
LEFT JOIN silver_products p ON p.product_id = i.product_id
LEFT JOIN silver_sellers s ON s.seller_id = i.seller_id
LEFT JOIN silver_translation t ON t.product_category_name = p.product_category_name
