cal_full AS (
  SELECT c.calendar_date, fw.fiscal_week_end_date, fp.fiscal_year_key, fw.fiscal_week_number
  FROM calendar_date c
  LEFT JOIN fiscal_week fw ON c.fiscal_week_key = fw.fiscal_week_key
  LEFT JOIN fiscal_period fp ON fw.fiscal_period_key = fp.fiscal_period_key
),
candidates AS (
  SELECT s.* FROM pos_sales s JOIN cal_full c ON s.business_date = c.calendar_date
  WHERE s.sale_line_id IS NOT NULL AND s.site_number IS NOT NULL AND s.business_date IS NOT NULL
    AND s.product_key IS NOT NULL AND s.unified_category IS NOT NULL AND s.single_units IS NOT NULL
    AND s.sales_usd IS NOT NULL
    AND s.week_end_date IS NOT DISTINCT FROM c.fiscal_week_end_date
    AND s.fiscal_year IS NOT DISTINCT FROM c.fiscal_year_key
    AND s.fiscal_week IS NOT DISTINCT FROM c.fiscal_week_number
)
