-- uses: windows, scope, weekly, status, fact
WITH spans AS (
  SELECT site_number, min(week_end_date) AS lo, max(week_end_date) AS hi FROM fact GROUP BY site_number
),
weeks AS (SELECT DISTINCT week_end_date FROM fact),
bridge AS (SELECT s.site_number, w.week_end_date FROM spans s JOIN weeks w ON w.week_end_date BETWEEN s.lo AND s.hi)
SELECT b.site_number, min(b.week_end_date) AS first_week, max(b.week_end_date) AS last_week,
       count(*) AS span_weeks, a.active_weeks, count(*) - a.active_weeks AS gap_weeks
FROM bridge b
JOIN (SELECT site_number, count(DISTINCT week_end_date) AS active_weeks FROM fact GROUP BY site_number) a
  ON a.site_number = b.site_number
GROUP BY b.site_number, a.active_weeks
