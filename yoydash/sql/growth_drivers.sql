-- uses: windows, scope, weekly
WITH w AS (
  SELECT unified_category, market, unified_sub_category, brand, manufacturer, size_desc, promotion_type,
         coalesce(sales_cy, 0) AS cy, coalesce(sales_py, 0) AS py FROM weekly
),
totals AS (
  SELECT unified_category, sum(cy) AS s1, sum(py) AS s0, sum(abs(cy) + abs(py)) AS volume FROM w GROUP BY ALL HAVING sum(py) > 0
),
enumerated AS (
  SELECT unified_category, 63 - grouping_id(market, unified_sub_category, brand, manufacturer, size_desc, promotion_type) AS used,
         market, unified_sub_category, brand, manufacturer, size_desc, promotion_type,
         sum(cy) AS sales_cy, sum(py) AS sales_py, sum(abs(cy) + abs(py)) AS own_volume
  FROM w GROUP BY unified_category, CUBE (market, unified_sub_category, brand, manufacturer, size_desc, promotion_type)
),
segments AS (
  SELECT e.*, round(((sales_cy * 100)::HUGEINT * (s0 * 100)::HUGEINT - (sales_py * 100)::HUGEINT * (s1 * 100)::HUGEINT)::DOUBLE / (s0 * 100)::DOUBLE)::BIGINT AS cents
  FROM enumerated e JOIN totals t USING (unified_category)
  WHERE bit_count(used) BETWEEN 1 AND 3 AND own_volume > 0 AND own_volume >= 0.02 * volume
),
remaining AS (
  SELECT s.* FROM segments s
  WHERE cents <> 0 AND NOT EXISTS (
    SELECT 1 FROM segments p
    WHERE p.unified_category = s.unified_category AND p.used <> s.used AND (p.used & s.used) = p.used
      AND ((p.used & 32) = 0 OR p.market IS NOT DISTINCT FROM s.market)
      AND ((p.used & 16) = 0 OR p.unified_sub_category IS NOT DISTINCT FROM s.unified_sub_category)
      AND ((p.used & 8) = 0 OR p.brand IS NOT DISTINCT FROM s.brand)
      AND ((p.used & 4) = 0 OR p.manufacturer IS NOT DISTINCT FROM s.manufacturer)
      AND ((p.used & 2) = 0 OR p.size_desc IS NOT DISTINCT FROM s.size_desc)
      AND ((p.used & 1) = 0 OR p.promotion_type IS NOT DISTINCT FROM s.promotion_type)
      AND sign(p.cents) = sign(s.cents) AND abs(p.cents) >= abs(s.cents))
)
SELECT unified_category,
       concat_ws(',', CASE WHEN used & 32 > 0 THEN 'market' END, CASE WHEN used & 16 > 0 THEN 'unified_sub_category' END,
                 CASE WHEN used & 8 > 0 THEN 'brand' END, CASE WHEN used & 4 > 0 THEN 'manufacturer' END,
                 CASE WHEN used & 2 > 0 THEN 'size_desc' END, CASE WHEN used & 1 > 0 THEN 'promotion_type' END) AS attributes,
       market, unified_sub_category, brand, manufacturer, size_desc, promotion_type,
       sales_cy, sales_py, cents / 100 AS excess
FROM remaining QUALIFY rank() OVER (PARTITION BY unified_category ORDER BY abs(cents) DESC) <= 10
