-- uses: windows, scope, weekly, status, fact_by_category
SELECT country, state, market, count(DISTINCT site_number) AS site_count,
       coalesce(sum(sales_cy), 0) AS sales_cy, coalesce(sum(sales_py), 0) AS sales_py,
       CASE WHEN coalesce(sum(sales_py), 0) <> 0
            THEN CAST(coalesce(sum(sales_cy), 0) AS DOUBLE) / CAST(sum(sales_py) AS DOUBLE) - 1 END AS growth
FROM fact_bc WHERE same_site = 'Same Site' GROUP BY country, state, market
