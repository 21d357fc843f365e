SELECT week_end_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - business_date > 7) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - business_date) AS INTEGER) AS max_lag_days,
       sum(sales_usd) FILTER (WHERE CAST(loaded_at AS DATE) - business_date > 7) AS late_sales
FROM pos_sales GROUP BY week_end_date
