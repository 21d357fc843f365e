-- uses: windows, scope, weekly
SELECT unified_category, promotion_type, count(*) AS line_count, coalesce(sum(units_cy), 0) AS units_cy,
       coalesce(sum(sales_cy), 0) AS sales_cy, coalesce(sum(sales_py), 0) AS sales_py
FROM weekly GROUP BY unified_category, promotion_type
