-- uses: dim_date
SELECT date, month_name, weekday FROM dim_date
