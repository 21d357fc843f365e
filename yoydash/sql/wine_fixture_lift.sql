-- uses: windows, scope, weekly
WITH fx AS (
  SELECT w.site_number, w.week_end_date, w.sales_cy, coalesce(f.wine_fixture, 'No') AS wine_fixture
  FROM weekly w LEFT JOIN site_fixture f ON w.site_number = f.site_number
  WHERE w.unified_category = 'Wine'
),
sw AS (SELECT wine_fixture, site_number, week_end_date, sum(sales_cy) AS s FROM fx GROUP BY ALL)
SELECT wine_fixture, count(DISTINCT site_number) AS site_count,
       count(*) FILTER (WHERE s IS NOT NULL AND s <> 0) AS site_weeks,
       coalesce(sum(s), 0) AS sales_cy,
       CAST(coalesce(sum(s), 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE s IS NOT NULL AND s <> 0), 0) AS avg_weekly_sales
FROM sw GROUP BY wine_fixture
