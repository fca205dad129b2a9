-- uses: row_verdicts
SELECT * FROM row_verdicts WHERE reject_reason IS NOT NULL
