-- uses: fact_orders
WITH buyers AS (
    SELECT customer_unique_id,
        max(order_purchase_timestamp)::DATE AS last_day, count(*) AS frequency, sum(order_value) AS monetary
    FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id != ''
    GROUP BY ALL
)
SELECT customer_unique_id, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, frequency, monetary,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
