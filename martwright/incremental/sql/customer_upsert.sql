-- uses: unique_customers, usable_customer_updates
SELECT * EXCLUDE (row_no)
FROM (SELECT * FROM unique_customers UNION ALL BY NAME SELECT * FROM usable_customer_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, row_no DESC) = 1
