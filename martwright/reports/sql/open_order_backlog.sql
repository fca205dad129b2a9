-- uses: unique_orders
WITH placed AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_estimated_delivery_date::DATE AS promised,
        coalesce(order_delivered_customer_date::DATE, 'infinity') AS delivered
    FROM unique_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS backlog_day FROM placed
)
SELECT backlog_day, count(bought) AS open_orders, count(*) FILTER (promised < backlog_day) AS overdue_orders
FROM calendar LEFT JOIN placed ON bought <= backlog_day AND backlog_day < delivered
GROUP BY ALL
