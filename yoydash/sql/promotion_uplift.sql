-- uses: windows, scope
WITH lines AS (
  SELECT c.site_number, c.unified_category, c.product_key, c.promotion_key, c.business_date, coalesce(c.single_units, 0) AS units
  FROM scoped_cy c
),
base AS (
  SELECT site_number, unified_category, product_key, sum(units) / count(DISTINCT business_date) AS rate
  FROM lines WHERE promotion_key IS NULL GROUP BY ALL
),
promoted AS (
  SELECT site_number, unified_category, product_key, promotion_key, sum(units) AS units, count(DISTINCT business_date) AS days
  FROM lines WHERE promotion_key IS NOT NULL GROUP BY ALL
)
SELECT p.promotion_key, p.unified_category, count(*) AS pair_count, sum(p.units) AS promoted_units,
       sum(b.rate * p.days) AS expected_units, sum(p.units) / sum(b.rate * p.days) - 1 AS uplift
FROM promoted p JOIN base b ON p.site_number = b.site_number AND p.unified_category = b.unified_category
                           AND p.product_key IS NOT DISTINCT FROM b.product_key
WHERE b.rate > 0 GROUP BY p.promotion_key, p.unified_category
