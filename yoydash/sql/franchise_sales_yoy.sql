-- uses: windows, scope, weekly
SELECT franchise_flag, unified_category, count(DISTINCT site_number) AS site_count,
       coalesce(sum(sales_cy), 0) AS sales_cy, coalesce(sum(sales_py), 0) AS sales_py,
       CASE WHEN coalesce(sum(sales_py), 0) <> 0
            THEN CAST(coalesce(sum(sales_cy), 0) AS DOUBLE) / CAST(sum(sales_py) AS DOUBLE) - 1 END AS growth
FROM (SELECT w.*, CASE WHEN w.site_number IN (SELECT site_number FROM franchise) THEN 'Y' ELSE 'N' END
             AS franchise_flag FROM weekly w) x
GROUP BY franchise_flag, unified_category
