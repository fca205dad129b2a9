SELECT row_no, order_id, changed_at,
    max(changed_at) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
    (epoch_us(newest_before) - epoch_us(changed_at)) // 1000000 AS late_seconds
FROM order_updates
QUALIFY newest_before > changed_at + INTERVAL 1 HOUR
