-- uses: silver_order_items, silver_payments
WITH entries AS (
    SELECT order_id, true AS is_item, price::DECIMAL(19, 2) + freight_value AS amount FROM silver_order_items
    UNION ALL
    SELECT order_id, false, payment_value FROM silver_payments
)
SELECT order_id,
    coalesce(sum(amount) FILTER (is_item), 0) AS billed,
    coalesce(sum(amount) FILTER (NOT is_item), 0) AS paid,
    paid - billed AS difference,
    CASE
        WHEN NOT bool_or(is_item) THEN 'no_items'
        WHEN bool_and(is_item) THEN 'no_payment'
        WHEN count(amount) < count(*) THEN 'unreadable'
        WHEN difference = 0 THEN 'matched'
        WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM entries
GROUP BY order_id
