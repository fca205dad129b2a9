-- uses: usable_order_updates
WITH reports AS (
    SELECT * FROM usable_order_updates QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id, changed_at)
), steps AS (
    SELECT *, order_status != lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at) AS is_change
    FROM reports
)
SELECT order_id, arg_max(order_status, changed_at) AS order_status, max(changed_at) AS last_changed_at,
    count(*) FILTER (is_change) AS status_changes,
    coalesce(max(changed_at) FILTER (is_change), min(changed_at)) AS status_since
FROM steps
GROUP BY order_id
