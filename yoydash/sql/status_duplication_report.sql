-- uses: windows, scope, weekly, status
SELECT site_number, week_end_date, unified_sub_category, count(*) AS status_rows,
       count(DISTINCT unified_category) AS categories, count(DISTINCT same_site) AS statuses
FROM status GROUP BY site_number, week_end_date, unified_sub_category HAVING count(*) > 1
