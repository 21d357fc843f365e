-- uses: windows, scope
WITH weeks AS (
  SELECT unified_category, site_number, product_key, week_end_date, sum(single_units) AS units, sum(sales_usd)::DOUBLE AS sales
  FROM scoped_cy WHERE single_units IS NOT NULL AND sales_usd IS NOT NULL GROUP BY ALL HAVING sum(single_units) > 0 AND sum(sales_usd) > 0
),
logs AS (
  SELECT unified_category, site_number, product_key, ln(sales / units) AS x, ln(units) AS y,
         count(*) OVER s AS n, avg(ln(sales / units)) OVER s AS mx, avg(ln(units)) OVER s AS my
  FROM weeks WINDOW s AS (PARTITION BY unified_category, site_number, product_key)
)
SELECT unified_category, count(DISTINCT (site_number, product_key)) AS series_count, count(*) AS week_count,
       CASE WHEN sum((x - mx) * (x - mx)) >= 1e-12 THEN sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) END AS response
FROM logs WHERE n >= 2 GROUP BY ALL
