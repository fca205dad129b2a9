-- uses: row_verdicts
SELECT row_no, order_id, if(kept, 'kept', reject_reason) AS outcome
FROM raw_orders JOIN row_verdicts USING (row_no)
WHERE table_name = 'orders'
