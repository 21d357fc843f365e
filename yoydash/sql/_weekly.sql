cy_rollup AS (
  SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
         week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
         unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
         concat_ws('||', upc, item_desc) AS item_upc_desc, item_desc, trim(brand) AS brand,
         manufacturer, size_desc, package_qty, environment_name AS sys_environment_name,
         promotion_key, promotion_id, promotion_desc, promotion_type,
         sum(single_units) AS units_cy, CAST(0 AS DOUBLE) AS units_py,
         sum(sales_usd) AS sales_cy, CAST(0 AS DECIMAL(38,2)) AS sales_py
  FROM scoped_cy
  GROUP BY ALL
),
py_rollup AS (
  SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
         week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
         unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
         concat_ws('||', upc, item_desc) AS item_upc_desc, item_desc, trim(brand) AS brand,
         manufacturer, size_desc, package_qty, environment_name AS sys_environment_name,
         promotion_key, promotion_id, promotion_desc, promotion_type,
         CAST(0 AS DOUBLE) AS units_cy, sum(package_qty) AS units_py,
         CAST(0 AS DECIMAL(38,2)) AS sales_cy, sum(sales_usd) AS sales_py
  FROM aligned
  GROUP BY ALL
),
weekly AS (
  SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
         week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
         unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
         item_upc_desc, item_desc, brand, manufacturer, size_desc, package_qty,
         sys_environment_name, promotion_key, promotion_id, promotion_desc, promotion_type,
         CAST(sum(units_cy) AS DOUBLE) AS units_cy, CAST(sum(units_py) AS DOUBLE) AS units_py,
         CAST(sum(sales_cy) AS DECIMAL(38,2)) AS sales_cy,
         CAST(sum(sales_py) AS DECIMAL(38,2)) AS sales_py
  FROM (SELECT * FROM cy_rollup UNION ALL SELECT * FROM py_rollup) u
  GROUP BY site_number, country, state, business_unit, region, market, latitude, longitude,
           week_end_date, fiscal_year, fiscal_week, unified_department, unified_category,
           unified_sub_category, department_desc, category_desc, sub_category_desc, product_key,
           item_upc_desc, item_desc, brand, manufacturer, size_desc, package_qty,
           sys_environment_name, promotion_key, promotion_id, promotion_desc, promotion_type
)
