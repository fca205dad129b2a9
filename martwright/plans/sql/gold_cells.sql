-- uses: dim_customer, dim_customer_history, dim_product, dim_seller, dim_geolocation, dim_date
-- uses: fact_sales, fact_reviews, revenue_mart, kpi_summary
SELECT 'dim_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customer_history' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_product' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_seller' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_seller)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_geolocation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_geolocation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_sales' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'revenue_mart' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM revenue_mart)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'kpi_summary' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM kpi_summary)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
