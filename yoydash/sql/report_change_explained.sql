WITH versions AS (
  SELECT d.side, s.*, row_number() OVER (
           PARTITION BY d.side, sale_line_id
           ORDER BY loaded_at DESC NULLS LAST, sales_usd DESC NULLS LAST, single_units DESC NULLS LAST,
                    site_number ASC NULLS FIRST, business_date ASC NULLS FIRST, product_key ASC NULLS FIRST,
                    promotion_key ASC NULLS FIRST, week_end_date, unified_category) AS n
  FROM pos_sales s JOIN (VALUES ('before', DATE '2026-10-28'), ('after', DATE '2026-11-04')) d(side, known) ON s.loaded_at::DATE <= d.known
),
used AS (SELECT * FROM versions WHERE n = 1),
counted AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM used b WHERE b.side = 'before' AND b.sale_line_id = u.sale_line_id) AS unseen FROM used u
  WHERE unified_category IN ('Beer', 'Wine', 'Liquor', 'Cigarettes', 'Instant Lottery Sales', 'Online Lotto Sales',
                             'Other Tobacco Products', 'E-Cigs Pods', 'E-Cigs Devices')
),
sums AS (
  SELECT week_end_date, unified_category, coalesce(sum(sales_usd) FILTER (side = 'before'), 0) AS sales_before,
         coalesce(sum(sales_usd) FILTER (side = 'after'), 0) AS sales_after,
         coalesce(sum(sales_usd) FILTER (side = 'after' AND unseen AND business_date >= DATE '2026-10-28'), 0) AS new_sales,
         coalesce(sum(sales_usd) FILTER (side = 'after' AND unseen AND business_date < DATE '2026-10-28'), 0) AS late_sales
  FROM counted GROUP BY ALL
)
SELECT *, sales_after - sales_before - new_sales - late_sales AS restated_sales FROM sums
