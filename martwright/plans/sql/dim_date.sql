-- uses: silver_orders
SELECT date, year(date)::INTEGER AS order_year, month(date)::INTEGER AS order_month, day(date)::INTEGER AS day,
    monthname(date) AS month_name, quarter(date)::INTEGER AS quarter, year(date)::INTEGER AS year,
    dayname(date) AS weekday
FROM (SELECT DISTINCT order_purchase_timestamp AS date FROM silver_orders)
