-- uses: windows, scope, weekly, status, fact_by_category
SELECT CASE WHEN grouping(site_number) = 0 THEN 'site' WHEN grouping(market) = 0 THEN 'market'
            WHEN grouping(state) = 0 THEN 'state' WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS geo_level,
       CASE WHEN grouping(unified_sub_category) = 0 THEN 'sub_category' WHEN grouping(unified_category) = 0 THEN 'category'
            WHEN grouping(unified_department) = 0 THEN 'department' ELSE 'all' END AS product_level,
       country, state, market, site_number, unified_department, unified_category, unified_sub_category,
       count(DISTINCT site) AS site_count, coalesce(sum(sales_cy), 0) AS sales_cy, coalesce(sum(sales_py), 0) AS sales_py,
       CASE WHEN coalesce(sum(sales_py), 0) <> 0
            THEN CAST(coalesce(sum(sales_cy), 0) AS DOUBLE) / CAST(sum(sales_py) AS DOUBLE) - 1 END AS growth
FROM (SELECT *, site_number AS site FROM fact_bc WHERE same_site = 'Same Site')
GROUP BY ROLLUP (country, state, market, site_number), ROLLUP (unified_department, unified_category, unified_sub_category)
HAVING count(*) > 0
