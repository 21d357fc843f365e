-- uses: windows, scope, weekly_single_units
WITH products AS (
  SELECT unified_category, product_key, coalesce(sum(units_cy), 0) AS u1, coalesce(sum(units_py), 0) AS u0,
         coalesce(sum(sales_cy), 0) AS s1, coalesce(sum(sales_py), 0) AS s0
  FROM weekly GROUP BY ALL
),
continuing AS (
  SELECT unified_category, sum(s1 - u1 * s0 / u0) AS price_effect, (sum(u1) - sum(u0)) * sum(s0) / sum(u0) AS volume_effect,
         sum(u1 * s0 / u0) - sum(u1) * sum(s0) / sum(u0) AS mix_effect
  FROM products WHERE u1 > 0 AND u0 > 0 GROUP BY ALL
),
totals AS (
  SELECT unified_category, sum(s1) AS sales_cy, sum(s0) AS sales_py,
         coalesce(sum(s1 - s0) FILTER (NOT (u1 > 0 AND u0 > 0)), 0) AS range_effect
  FROM products GROUP BY ALL
)
SELECT t.unified_category, sales_cy, sales_py, coalesce(price_effect, 0)::DOUBLE AS price_effect,
       coalesce(volume_effect, 0)::DOUBLE AS volume_effect, coalesce(mix_effect, 0)::DOUBLE AS mix_effect,
       range_effect::DOUBLE AS range_effect
FROM totals t LEFT JOIN continuing c ON t.unified_category IS NOT DISTINCT FROM c.unified_category
