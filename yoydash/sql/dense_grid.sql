-- uses: windows, scope, weekly, status, fact
SELECT s.site_number, w.week_end_date, c.unified_category
FROM (SELECT DISTINCT site_number FROM fact) s
CROSS JOIN (SELECT DISTINCT week_end_date FROM fact) w
CROSS JOIN (SELECT DISTINCT unified_category FROM fact) c
