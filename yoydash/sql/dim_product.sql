-- uses: windows, scope, weekly, status, fact
SELECT product_key, unified_department, unified_category, unified_sub_category, sub_category_desc,
       manufacturer, brand_group, brand, size_desc, TRY_CAST(package_qty AS DECIMAL(9,2)) AS package_qty,
       item_upc_desc
FROM (SELECT DISTINCT product_key, unified_department, unified_category, unified_sub_category,
             sub_category_desc, manufacturer, brand_group, brand, size_desc, package_qty, item_upc_desc
      FROM fact) d
