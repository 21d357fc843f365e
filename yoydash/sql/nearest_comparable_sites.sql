-- uses: windows, scope, weekly, site_status
WITH positions AS (
  SELECT site_number, latitude, longitude FROM (
    SELECT site_number, latitude, longitude, row_number() OVER (PARTITION BY site_number ORDER BY week_end_date DESC, latitude, longitude) AS n
    FROM weekly WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) p
  WHERE n = 1
),
sites AS (SELECT * FROM site_status JOIN positions USING (site_number)),
pairs AS (
  SELECT a.site_number, a.same_site, b.site_number AS neighbour_site,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km,
         a.sales_cy, a.sales_py, b.sales_cy AS neighbour_sales_cy, b.sales_py AS neighbour_sales_py
  FROM sites a JOIN sites b ON a.site_number <> b.site_number AND b.same_site = 'Same Site'
)
SELECT *, row_number() OVER (PARTITION BY site_number ORDER BY distance_km, neighbour_site) AS rank
FROM pairs QUALIFY rank <= 5
