-- uses: windows, scope, weekly, status, fact
SELECT b.site_number, b.week_end_date, b.unified_category, b.product_key, b.country, b.brand_desc,
       coalesce(m.brand_group, 'Other') AS brand_group, b.sales_cy, b.sales_py
FROM branded b
LEFT JOIN brand_mapping m
  ON b.brand_desc = m.brand_desc AND b.country = m.country AND b.unified_category = m.category
