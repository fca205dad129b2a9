-- uses: unique_customers, usable_customer_updates
WITH records AS (
    SELECT *, [customer_unique_id, customer_city, customer_state] AS tracked
    FROM (SELECT * FROM unique_customers UNION ALL BY NAME SELECT * FROM usable_customer_updates)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, changed_at)
), changes AS (
    SELECT * FROM records
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER customer)::INTEGER AS version, customer_unique_id, customer_city, customer_state,
    changed_at AS effective_start_date,
    lead(changed_at) OVER customer AS effective_end_date,
    lead(changed_at) OVER customer IS NULL AS is_current
FROM changes
WINDOW customer AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
