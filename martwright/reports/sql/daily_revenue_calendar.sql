-- uses: fact_orders
WITH placed AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS order_day, order_value
    FROM fact_orders
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT customer_state,
        unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM placed))::DATE AS order_day
    FROM (SELECT DISTINCT customer_state FROM placed)
), daily AS (
    SELECT customer_state, order_day, count(order_value) AS order_count, coalesce(sum(order_value), 0) AS revenue
    FROM calendar LEFT JOIN placed USING (customer_state, order_day)
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (PARTITION BY customer_state ORDER BY order_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY customer_state ORDER BY order_day) AS revenue_to_date
FROM daily
