-- uses: sales
SELECT * EXCLUDE (sales_no),
    row_number() OVER customer AS customer_order_rank,
    CASE WHEN total_sale IS NOT NULL THEN sum(total_sale) OVER customer END AS running_customer_sales
FROM sales
WINDOW customer AS (PARTITION BY customer_id ORDER BY sales_no)
