-- uses: windows, scope, weekly, status, fact
WITH spans AS (
  SELECT site_number, min(week_end_date) AS lo, max(week_end_date) AS hi FROM fact GROUP BY site_number
),
site_totals AS (
  SELECT site_number, business_unit, region, market, latitude, longitude, state, country,
         wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category
  FROM fact, params
  WHERE unified_category = 'Wine' OR week_end_date BETWEEN params.as_of - 91 AND params.as_of
  GROUP BY ALL
)
SELECT 'dim_product' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT product_key, unified_department, unified_category,
               unified_sub_category, sub_category_desc, manufacturer, brand_group, brand, size_desc,
               package_qty, item_upc_desc FROM fact) d) AS row_count
UNION ALL SELECT 'dim_site', (SELECT count(*) FROM site_totals)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT DISTINCT week_end_date, fiscal_year, fiscal_week,
                                                     fiscal_year_week FROM fact) d)
UNION ALL SELECT 'site_week', (SELECT count(*) FROM spans s
                               JOIN (SELECT DISTINCT week_end_date FROM fact) w ON w.week_end_date BETWEEN s.lo AND s.hi
                               CROSS JOIN (SELECT DISTINCT unified_category FROM fact) c)
UNION ALL SELECT 'dim_promotion', (SELECT count(*) FROM (SELECT DISTINCT promotion_key, promotion_id,
                                                          promotion_desc, promotion_type FROM fact) d)
