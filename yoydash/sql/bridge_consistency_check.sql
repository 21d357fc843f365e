-- uses: windows, scope, weekly, status, fact
WITH spans AS (
  SELECT site_number, min(week_end_date) AS lo, max(week_end_date) AS hi FROM fact GROUP BY site_number
),
bridge AS (
  SELECT s.site_number, w.week_end_date, c.unified_category
  FROM spans s
  JOIN (SELECT DISTINCT week_end_date FROM fact) w ON w.week_end_date BETWEEN s.lo AND s.hi
  CROSS JOIN (SELECT DISTINCT unified_category FROM fact) c
)
SELECT DISTINCT f.site_number, f.week_end_date, f.unified_category FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.site_number = f.site_number
                  AND b.week_end_date = f.week_end_date AND b.unified_category = f.unified_category)
