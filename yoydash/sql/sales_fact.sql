-- uses: windows, scope, weekly, status, fact
SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
       week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
       unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
       item_upc_desc, item_desc, brand, manufacturer, size_desc, package_qty, sys_environment_name,
       promotion_key, promotion_id, promotion_desc, promotion_type, units_cy, units_py, sales_cy,
       sales_py, brand_desc, brand_group, wine_fixture, pb_rack, breezer_cooler, standing_cooler,
       fixture_group, same_site, fiscal_year_week, site_week_key
FROM fact
