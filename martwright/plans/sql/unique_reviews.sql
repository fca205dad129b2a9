-- uses: silver_reviews
SELECT * FROM silver_reviews QUALIFY row_no = min(row_no) OVER (PARTITION BY review_id)
