-- uses: silver_payments
SELECT * FROM silver_payments
