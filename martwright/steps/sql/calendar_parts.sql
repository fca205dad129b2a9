-- uses: dim_date
SELECT date, day, quarter, year FROM dim_date
