-- uses: silver_reviews
SELECT order_id, review_id, review_score, review_answer_timestamp, count(*) OVER (PARTITION BY order_id) AS review_count
FROM silver_reviews
QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
