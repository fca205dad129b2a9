-- uses: unique_orders, usable_order_updates
SELECT * EXCLUDE (row_no)
FROM (SELECT * FROM unique_orders UNION ALL BY NAME SELECT * FROM usable_order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, row_no DESC) = 1
