-- uses: silver_customers, usable_customer_updates
WITH RECURSIVE links AS (
    SELECT customer_id, customer_unique_id FROM silver_customers
    UNION
    SELECT customer_id, customer_unique_id FROM usable_customer_updates
), reachable (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION
    SELECT reachable.customer_id, onward.customer_id
    FROM reachable
    JOIN links own ON own.customer_id = reached AND own.customer_unique_id != ''
    JOIN links onward ON onward.customer_unique_id = own.customer_unique_id
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
