-- uses: windows
WITH weekly AS (
  SELECT site_number, week_end_date, sum(sales_usd)::DOUBLE AS sales FROM weekly_ledger, win
  WHERE week_end_date <= win.end_date AND sales_usd IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT site_number, week_end_date, sales / avg(sales) OVER (PARTITION BY week_end_date) AS level
  FROM weekly QUALIFY avg(sales) OVER (PARTITION BY week_end_date) > 0
),
splits AS (
  SELECT a.site_number, a.week_end_date AS shift_week, count(*) FILTER (b.week_end_date < a.week_end_date) AS n1,
         count(*) FILTER (b.week_end_date >= a.week_end_date) AS n2,
         avg(b.level) FILTER (b.week_end_date < a.week_end_date) AS level_before, avg(b.level) FILTER (b.week_end_date >= a.week_end_date) AS level_after,
         coalesce(var_pop(b.level) FILTER (b.week_end_date < a.week_end_date), 0) AS v1, var_pop(b.level) FILTER (b.week_end_date >= a.week_end_date) AS v2,
         var_pop(b.level) AS v
  FROM levels a JOIN levels b USING (site_number) GROUP BY ALL
)
SELECT site_number, shift_week, level_before, level_after, 1 - (n1 * v1 + n2 * v2) / ((n1 + n2) * v) AS explained
FROM (SELECT *, row_number() OVER (PARTITION BY site_number ORDER BY n1 * v1 + n2 * v2, shift_week) AS best FROM splits WHERE n1 >= 13 AND n2 >= 13 AND v > 1e-18) s
WHERE best = 1 AND explained >= 0.5
