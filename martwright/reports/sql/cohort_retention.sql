-- uses: fact_orders
WITH placed AS (
    SELECT customer_unique_id, order_purchase_timestamp,
        date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id != ''
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_purchase_timestamp::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers, cohort_size, active_buyers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
