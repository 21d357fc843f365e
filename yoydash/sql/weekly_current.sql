-- uses: windows, scope
SELECT site_number, week_end_date, unified_category, unified_sub_category, product_key,
       concat_ws('||', upc, item_desc) AS item_upc_desc, trim(brand) AS brand, package_qty,
       promotion_key, sum(single_units) AS units_cy, sum(sales_usd) AS sales_cy
FROM scoped_cy
GROUP BY site_number, country, state, business_unit, region, market, latitude, longitude,
         week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
         unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
         concat_ws('||', upc, item_desc), item_desc, trim(brand), manufacturer, size_desc, package_qty,
         environment_name, promotion_key, promotion_id, promotion_desc, promotion_type
