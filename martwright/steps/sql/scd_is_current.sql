-- uses: scd_effective_end
SELECT * EXCLUDE (effective_end_date), effective_end_date IS NULL AS is_current FROM scd_effective_end
