-- uses: windows, scope
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM pos_sales),
rep AS (
  SELECT n.rid,
         bool_or(CASE WHEN n.business_unit = 'Unknown' AND f.site_number IS NOT NULL
                      THEN f.bu_simplified_name ELSE n.business_unit END IS NOT NULL
                 AND CASE WHEN n.business_unit = 'Unknown' AND f.site_number IS NOT NULL
                          THEN f.bu_simplified_name ELSE n.business_unit END <> 'Unknown') AS known
  FROM numbered n
  LEFT JOIN franchise f ON n.site_number = f.site_number AND n.region = f.region_id
  GROUP BY n.rid
)
SELECT outcome, count(*) AS row_count FROM (
  SELECT CASE
           WHEN n.unified_category IS NULL OR n.unified_category NOT IN
                ('Beer', 'Wine', 'Liquor', 'Cigarettes', 'Instant Lottery Sales', 'Online Lotto Sales',
                 'Other Tobacco Products', 'E-Cigs Pods', 'E-Cigs Devices') THEN 'out_of_scope_category'
           WHEN NOT (n.business_date BETWEEN win.py_start AND win.end_date) THEN 'outside_windows'
           WHEN NOT r.known THEN 'unknown_business_unit'
           WHEN n.business_date BETWEEN win.py_start AND win.py_end
                AND NOT (n.business_date BETWEEN win.cy_start AND win.end_date)
                AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.same_day_ly = n.business_date)
             THEN 'unaligned_prior_year'
           ELSE 'kept' END AS outcome
  FROM numbered n JOIN rep r ON n.rid = r.rid CROSS JOIN win
) x GROUP BY outcome
