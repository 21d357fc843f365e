-- uses: windows, scope, weekly_single_units
SELECT site_number, week_end_date, unified_category, unified_sub_category, product_key, item_upc_desc, brand,
       package_qty, promotion_key, market, business_unit, units_cy, units_py, sales_cy, sales_py
FROM weekly
