-- uses: windows, scope, weekly, status, fact
SELECT site_number, business_unit, region, market, latitude, longitude, state, country,
       wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category,
       sum(units_cy) AS units_cy, sum(units_py) AS units_py
FROM fact, params
WHERE unified_category = 'Wine' OR week_end_date BETWEEN params.as_of - 91 AND params.as_of
GROUP BY site_number, business_unit, region, market, latitude, longitude, state, country,
         wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category
