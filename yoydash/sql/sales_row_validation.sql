WITH cal AS (
  SELECT c.calendar_date, fw.fiscal_week_end_date, fp.fiscal_year_key, fw.fiscal_week_number
  FROM calendar_date c
  LEFT JOIN fiscal_week fw ON c.fiscal_week_key = fw.fiscal_week_key
  LEFT JOIN fiscal_period fp ON fw.fiscal_period_key = fp.fiscal_period_key
),
checked AS (
  SELECT s.sale_line_id, s.business_date,
         CASE WHEN s.sale_line_id IS NULL OR s.site_number IS NULL OR s.business_date IS NULL
                   OR s.product_key IS NULL OR s.unified_category IS NULL OR s.single_units IS NULL
                   OR s.sales_usd IS NULL THEN 'missing_field'
              WHEN c.calendar_date IS NULL THEN 'no_calendar_day'
              WHEN s.week_end_date IS DISTINCT FROM c.fiscal_week_end_date
                   OR s.fiscal_year IS DISTINCT FROM c.fiscal_year_key
                   OR s.fiscal_week IS DISTINCT FROM c.fiscal_week_number THEN 'week_mismatch'
         END AS reason
  FROM pos_sales s LEFT JOIN cal c ON s.business_date = c.calendar_date
)
SELECT * FROM checked WHERE reason IS NOT NULL
