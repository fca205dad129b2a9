-- uses: usable_order_updates
SELECT date_trunc('hour', changed_at) AS hour_start, order_status, count(DISTINCT order_id) AS order_count
FROM usable_order_updates
GROUP BY ALL
