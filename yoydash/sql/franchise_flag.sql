-- uses: windows, scope, weekly, status, fact
SELECT DISTINCT site_number,
       CASE WHEN site_number IN (SELECT site_number FROM franchise) THEN 'Y' ELSE 'N' END AS franchise_flag
FROM fact
