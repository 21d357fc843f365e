WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY sale_line_id ORDER BY loaded_at ASC, sales_usd DESC NULLS LAST) AS first_rn,
         row_number() OVER (PARTITION BY sale_line_id ORDER BY loaded_at DESC, sales_usd DESC NULLS LAST) AS last_rn
  FROM pos_sales
),
versions AS (
  SELECT sale_line_id, count(*) AS versions FROM (SELECT DISTINCT * FROM pos_sales) d GROUP BY sale_line_id
)
SELECT r.sale_line_id, count(*) AS copies, v.versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       max(CASE WHEN first_rn = 1 THEN sales_usd END) AS sales_first,
       max(CASE WHEN last_rn = 1 THEN sales_usd END) AS sales_last
FROM ranked r JOIN versions v ON r.sale_line_id = v.sale_line_id
GROUP BY r.sale_line_id, v.versions
HAVING count(*) > 1
