-- uses: dim_seller, silver_order_items, fact_orders
WITH sold AS (
    SELECT seller_id, order_id, review_score, is_late,
        count(*) AS items, sum(price::DECIMAL(19, 2) + freight_value) AS amount
    FROM silver_order_items JOIN fact_orders USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_state, coalesce(sum(items), 0)::BIGINT AS item_count, count(order_id) AS order_count,
    coalesce(sum(amount), 0) AS revenue, avg(review_score) AS average_review_score, avg(is_late::INTEGER) AS late_share
FROM dim_seller LEFT JOIN sold USING (seller_id)
GROUP BY ALL
