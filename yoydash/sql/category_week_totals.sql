-- uses: windows, scope, weekly
SELECT week_end_date, unified_category, coalesce(sum(units_cy), 0) AS units_cy,
       coalesce(sum(units_py), 0) AS units_py, coalesce(sum(sales_cy), 0) AS sales_cy,
       coalesce(sum(sales_py), 0) AS sales_py
FROM weekly GROUP BY week_end_date, unified_category
