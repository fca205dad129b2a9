-- uses: unique_orders, unique_reviews
SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late,
    count(*) AS review_count, avg(review_score) AS average_score, avg((review_score <= 2)::INTEGER) AS low_share,
    count(nullif(review_comment_message, '')) / count(*) AS comment_share
FROM unique_reviews JOIN unique_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND days_late IS NOT NULL
GROUP BY ALL
