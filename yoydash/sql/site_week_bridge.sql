-- uses: windows, scope, weekly, status, fact
WITH spans AS (
  SELECT site_number, min(week_end_date) AS lo, max(week_end_date) AS hi FROM fact GROUP BY site_number
),
weeks AS (SELECT DISTINCT week_end_date FROM fact),
cats AS (SELECT DISTINCT unified_category FROM fact)
SELECT concat_ws('|', s.site_number, w.week_end_date) AS site_week_key, s.site_number,
       w.week_end_date, c.unified_category
FROM spans s JOIN weeks w ON w.week_end_date BETWEEN s.lo AND s.hi CROSS JOIN cats c
