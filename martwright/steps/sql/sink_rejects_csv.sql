-- uses: quarantine_rejects
SELECT row_no, nullif(COLUMNS('^(review|order)_'), ''), kept, reject_reason
FROM raw_reviews JOIN quarantine_rejects USING (row_no)
WHERE table_name = 'reviews'
