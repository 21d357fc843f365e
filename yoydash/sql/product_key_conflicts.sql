-- uses: windows, scope, weekly, status, fact
WITH dim AS (
  SELECT product_key, unified_department, unified_category, unified_sub_category, sub_category_desc,
         manufacturer, brand_group, brand, size_desc, TRY_CAST(package_qty AS DECIMAL(9,2)) AS package_qty,
         item_upc_desc
  FROM (SELECT DISTINCT product_key, unified_department, unified_category, unified_sub_category,
               sub_category_desc, manufacturer, brand_group, brand, size_desc, package_qty, item_upc_desc
        FROM fact) d
)
SELECT product_key, count(*) AS dim_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim d2 WHERE d2.product_key IS NOT DISTINCT FROM d.product_key) z)
         AS distinct_rows,
       count(DISTINCT brand_group) AS brand_groups, count(DISTINCT item_upc_desc) AS item_labels
FROM dim d GROUP BY product_key HAVING count(*) > 1
