-- uses: windows, scope, weekly
SELECT period, source_total, output_total, CAST(output_total - source_total AS DECIMAL(38,2)) AS difference
FROM (
  SELECT 'CY' AS period, (SELECT coalesce(sum(sales_usd), 0) FROM scoped_cy) AS source_total,
         (SELECT coalesce(sum(sales_cy), 0) FROM weekly) AS output_total
  UNION ALL
  SELECT 'PY', (SELECT coalesce(sum(sales_usd), 0) FROM aligned), (SELECT coalesce(sum(sales_py), 0) FROM weekly)
) x
