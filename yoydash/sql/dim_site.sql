-- uses: windows, scope, weekly, status, fact
WITH totals AS (
  SELECT site_number, business_unit, region, market, latitude, longitude, state, country,
         wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category,
         sum(units_cy) AS units_cy, sum(units_py) AS units_py
  FROM fact, params
  WHERE unified_category = 'Wine' OR week_end_date BETWEEN params.as_of - 91 AND params.as_of
  GROUP BY ALL
)
SELECT DISTINCT t.site_number, business_unit, region, market, latitude, longitude, state, country,
       wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category,
       CASE WHEN coalesce(units_cy, 0) <> 0 AND coalesce(units_py, 0) <> 0 THEN 'Same Site'
            WHEN coalesce(units_cy, 0) <> 0 THEN 'CY Only' ELSE 'PY Only' END AS same_site,
       CASE WHEN EXISTS (SELECT 1 FROM franchise f WHERE f.site_number = t.site_number)
            THEN 'Y' ELSE 'N' END AS franchise_flag
FROM totals t
