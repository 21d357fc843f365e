-- uses: windows, scope, weekly, status, fact
WITH spans AS (
  SELECT site_number, min(week_end_date) AS lo, max(week_end_date) AS hi FROM fact GROUP BY site_number
),
days AS (
  SELECT s.site_number, w.week_end_date, w.week_end_date - n.n::INT AS day
  FROM spans s JOIN (SELECT DISTINCT week_end_date FROM fact) w ON w.week_end_date BETWEEN s.lo AND s.hi, range(7) n(n)
),
marked AS (
  SELECT *, EXISTS (FROM site_calendar c WHERE c.site_number = d.site_number AND c.status = 'Closed'
                    AND d.day >= c.from_date AND d.day <= coalesce(c.to_date, DATE '9999-12-31')) AS closed,
         EXISTS (FROM site_calendar c WHERE c.site_number = d.site_number AND c.status = 'Open'
                 AND d.day >= c.from_date AND d.day <= coalesce(c.to_date, DATE '9999-12-31')) AS open,
         EXISTS (FROM pos_sales p WHERE p.site_number = d.site_number AND p.business_date = d.day) AS sold
  FROM days d
),
counted AS (
  SELECT site_number, week_end_date, count(*) FILTER (open AND NOT closed) AS open_days, count(*) FILTER (closed) AS closed_days,
         count(*) FILTER (NOT open AND NOT closed) AS unknown_days, count(*) FILTER (sold) AS sale_days,
         count(*) FILTER (sold AND closed) AS closed_sale_days
  FROM marked GROUP BY ALL
)
SELECT *, CASE WHEN sale_days > 0 THEN 'Traded' WHEN closed_days = 7 THEN 'Closed' WHEN open_days > 0 THEN 'No sales'
          ELSE 'Unknown' END AS week_status
FROM counted
