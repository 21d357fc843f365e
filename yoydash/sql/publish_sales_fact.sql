-- uses: windows, scope, weekly, status, fact
SELECT site_number, week_end_date, unified_category, unified_sub_category, product_key, units_cy, units_py,
       sales_cy, sales_py, brand_group, same_site, site_week_key
FROM fact
