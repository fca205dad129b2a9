-- uses: sales
SELECT * EXCLUDE (sales_no) FROM sales
