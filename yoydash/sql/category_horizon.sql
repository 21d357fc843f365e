-- uses: windows, scope, weekly, status, fact
SELECT site_number, week_end_date, unified_category, unified_sub_category, product_key, units_cy,
       units_py, same_site
FROM fact, params
WHERE unified_category = 'Wine' OR week_end_date BETWEEN params.as_of - 91 AND params.as_of
