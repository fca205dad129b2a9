-- uses: silver_customers, silver_geolocation, silver_sellers, silver_orders, silver_order_items
-- uses: silver_products, silver_translation, silver_payments, silver_reviews
SELECT 'customers' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'geolocation' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_geolocation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'sellers' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_sellers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'orders' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'order_items' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'products' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'translation' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_translation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'payments' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'reviews' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM silver_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
