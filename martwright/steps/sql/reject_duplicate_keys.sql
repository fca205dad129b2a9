-- uses: quarantine_rejects
SELECT raw_customers.*, kept
FROM raw_customers JOIN quarantine_rejects USING (row_no)
WHERE table_name = 'customers' AND reject_reason = 'duplicate_pk'
