-- uses: windows, scope
SELECT week_end_date, unified_category, count(*) AS line_count,
       count(*) FILTER (WHERE single_units < 0) AS return_lines,
       coalesce(sum(sales_usd) FILTER (WHERE sales_usd < 0), 0) AS return_sales,
       CAST(count(*) FILTER (WHERE single_units < 0) AS DOUBLE) / count(*) AS return_rate
FROM scoped_cy GROUP BY week_end_date, unified_category
