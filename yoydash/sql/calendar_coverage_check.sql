-- uses: windows, scope
WITH days AS (
  SELECT CAST(d AS DATE) AS missing_date
  FROM win, generate_series(CAST(win.py_start AS TIMESTAMP), CAST(win.end_date AS TIMESTAMP), INTERVAL 1 DAY) t(d)
),
classified AS (
  SELECT days.missing_date,
         CASE WHEN c.calendar_date IS NULL THEN 'no_day'
              WHEN fw.fiscal_week_key IS NULL THEN 'no_week'
              WHEN fp.fiscal_period_key IS NULL THEN 'no_period' END AS reason
  FROM days
  LEFT JOIN calendar_date c ON c.calendar_date = days.missing_date
  LEFT JOIN fiscal_week fw ON c.fiscal_week_key = fw.fiscal_week_key
  LEFT JOIN fiscal_period fp ON fw.fiscal_period_key = fp.fiscal_period_key
)
SELECT k.missing_date, k.reason,
       (SELECT count(*) FROM pos_sales s, win
        WHERE s.business_date = k.missing_date - 364 AND s.business_date >= win.py_start
          AND s.unified_category IN ('Beer', 'Wine', 'Liquor', 'Cigarettes', 'Instant Lottery Sales',
                                     'Online Lotto Sales', 'Other Tobacco Products', 'E-Cigs Pods',
                                     'E-Cigs Devices')) AS py_rows_lost
FROM classified k WHERE k.reason IS NOT NULL
