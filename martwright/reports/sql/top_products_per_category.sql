-- uses: silver_order_items, dim_product
WITH sold AS (
    SELECT product_category_name, product_id, count(*) AS units, coalesce(sum(price), 0) AS revenue
    FROM silver_order_items JOIN dim_product USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
)
SELECT product_category_name,
    (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
    product_id, units, revenue
FROM sold
QUALIFY product_rank <= 10
