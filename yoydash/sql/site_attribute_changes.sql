-- uses: windows, scope, weekly
SELECT w.site_number, t.tuples, t.markets, min(w.week_end_date) AS first_week, max(w.week_end_date) AS last_week
FROM weekly w
JOIN (SELECT site_number, count(*) AS tuples, count(DISTINCT market) AS markets
      FROM (SELECT DISTINCT site_number, country, state, business_unit, region, market, latitude, longitude,
                   sys_environment_name FROM weekly) d
      GROUP BY site_number HAVING count(*) > 1) t ON w.site_number = t.site_number
GROUP BY w.site_number, t.tuples, t.markets
