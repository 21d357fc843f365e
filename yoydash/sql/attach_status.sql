-- uses: windows, scope, weekly, status
SELECT w.site_number, w.week_end_date, w.unified_category, w.unified_sub_category, w.product_key,
       w.units_cy, w.units_py, s.same_site
FROM weekly w
JOIN status s ON w.week_end_date = s.week_end_date AND w.site_number = s.site_number
 AND w.unified_sub_category = s.unified_sub_category
