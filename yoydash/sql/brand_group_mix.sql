-- uses: windows, scope, weekly, status, fact
WITH groups AS (
  SELECT b.country, b.unified_category, coalesce(m.brand_group, 'Other') AS brand_group,
         coalesce(sum(b.sales_cy), 0) AS sales_cy, coalesce(sum(b.sales_py), 0) AS sales_py
  FROM branded b
  LEFT JOIN brand_mapping m
    ON b.brand_desc = m.brand_desc AND b.country = m.country AND b.unified_category = m.category
  GROUP BY ALL
)
SELECT g.*, CAST(g.sales_cy AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS share_cy
FROM groups g
JOIN (SELECT country, unified_category, sum(sales_cy) AS total FROM groups GROUP BY ALL) t
  ON g.country IS NOT DISTINCT FROM t.country AND g.unified_category = t.unified_category
