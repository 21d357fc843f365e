-- uses: windows, scope, weekly, status, fact
SELECT brand_desc, country, unified_category, sum(sales_cy) AS sales_cy, sum(sales_py) AS sales_py
FROM branded b
WHERE NOT EXISTS (SELECT 1 FROM brand_mapping m
                  WHERE m.brand_desc = b.brand_desc AND m.country = b.country AND m.category = b.unified_category)
GROUP BY brand_desc, country, unified_category
