-- uses: revenue_mart
SELECT * FROM revenue_mart
