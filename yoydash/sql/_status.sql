tb AS (
  SELECT site_number, week_end_date, unified_category, unified_sub_category,
         coalesce(sum(units_cy), 0) AS units_cy, coalesce(sum(units_py), 0) AS units_py,
         coalesce(sum(sales_cy), 0) AS sales_cy, coalesce(sum(sales_py), 0) AS sales_py,
         coalesce(sum(CASE WHEN item_desc LIKE '%TB LIQUOR%' THEN sales_cy ELSE 0 END), 0) AS tb_sales_cy,
         coalesce(sum(CASE WHEN item_desc LIKE '%TB LIQUOR%' THEN sales_py ELSE 0 END), 0) AS tb_sales_py
  FROM weekly
  GROUP BY site_number, week_end_date, unified_category, unified_sub_category
),
qualified AS (
  SELECT *,
         CASE WHEN sales_cy > 0 AND (tb_sales_cy < 0.20 * sales_cy
                   OR (tb_sales_cy >= 0.20 * sales_cy AND tb_sales_cy <= 0.75 * sales_cy AND sales_cy >= 100))
              THEN 1 ELSE 0 END AS liquor_site_cy,
         CASE WHEN sales_py > 0 AND (tb_sales_py < 0.20 * sales_py
                   OR (tb_sales_py >= 0.20 * sales_py AND tb_sales_py <= 0.75 * sales_py AND sales_py >= 100))
              THEN 1 ELSE 0 END AS liquor_site_py
  FROM tb
),
status AS (
  SELECT site_number, week_end_date, unified_category, unified_sub_category, same_site
  FROM (
    SELECT *,
           CASE WHEN unified_category = 'Liquor' THEN
                  CASE WHEN liquor_site_cy = 1 AND liquor_site_py = 1 THEN 'Same Site'
                       WHEN liquor_site_cy = 1 THEN 'CY Only'
                       WHEN liquor_site_py = 1 THEN 'PY Only' END
                WHEN units_cy <> 0 AND units_py <> 0 THEN 'Same Site'
                WHEN units_cy <> 0 THEN 'CY Only'
                ELSE 'PY Only' END AS same_site
    FROM qualified
  ) x
  WHERE same_site IS NOT NULL
)
