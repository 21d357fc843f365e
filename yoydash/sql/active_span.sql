-- uses: windows, scope, weekly, status, fact
SELECT site_number, min(week_end_date) AS site_min_date, max(week_end_date) AS site_max_date
FROM fact GROUP BY site_number
