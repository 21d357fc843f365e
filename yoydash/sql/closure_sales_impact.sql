-- uses: windows, scope
WITH days AS (
  SELECT DISTINCT c.site_number, d.day::DATE AS day
  FROM win, range(win.cy_start::TIMESTAMP, win.end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) d(day), site_calendar c
  WHERE c.status = 'Closed' AND d.day >= c.from_date AND d.day <= coalesce(c.to_date, DATE '9999-12-31')
),
starts AS (
  SELECT *, NOT EXISTS (FROM days p WHERE p.site_number = d.site_number AND p.day = d.day - 1) AS begins FROM days d
),
runs AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY site_number ORDER BY day) AS run FROM starts
),
daily AS (
  SELECT r.*, (SELECT sum(sales_usd) FROM scoped_py s WHERE s.site_number = r.site_number AND s.business_date = r.day - 364) AS py,
         (SELECT sum(sales_usd) FROM scoped_cy s WHERE s.site_number = r.site_number AND s.business_date = r.day) AS cy
  FROM runs r
)
SELECT site_number, min(day) AS closed_from, max(day) AS closed_to, count(*) AS closed_days,
       coalesce(sum(py), 0) AS sales_py, coalesce(sum(cy), 0) AS sales_cy
FROM daily GROUP BY site_number, run
