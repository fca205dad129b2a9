-- uses: silver_orders, silver_reviews
SELECT o.row_no AS order_row_no, r.row_no AS review_row_no, o.order_id, review_id, review_score
FROM silver_orders o
LEFT JOIN silver_reviews r
    ON r.order_id = o.order_id
    AND review_answer_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 30 DAY
