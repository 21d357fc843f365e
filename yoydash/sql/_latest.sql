latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY sale_line_id
             ORDER BY loaded_at DESC NULLS LAST, sales_usd DESC NULLS LAST, single_units DESC NULLS LAST,
                      site_number ASC NULLS FIRST, business_date ASC NULLS FIRST,
                      product_key ASC NULLS FIRST, promotion_key ASC NULLS FIRST) AS rn
    FROM candidates
  ) x WHERE rn = 1
)
