franchise AS (
  SELECT DISTINCT site_number, region_id, division_desc, bu_simplified_name
  FROM site_info
  WHERE division_desc IN ('7100 - East Full Franchise POS', '7200 - North Full Franchise POS')
),
repaired AS (
  SELECT s.*,
         s.business_unit AS business_unit_raw,
         CASE WHEN s.business_unit = 'Unknown' AND f.site_number IS NOT NULL
              THEN f.bu_simplified_name ELSE s.business_unit END AS bu_fixed
  FROM pos_sales s
  LEFT JOIN franchise f ON s.site_number = f.site_number AND s.region = f.region_id
),
scoped AS (
  SELECT r.* EXCLUDE (business_unit, bu_fixed), r.bu_fixed AS business_unit
  FROM repaired r
  WHERE r.unified_category IN ('Beer', 'Wine', 'Liquor', 'Cigarettes', 'Instant Lottery Sales',
                               'Online Lotto Sales', 'Other Tobacco Products', 'E-Cigs Pods',
                               'E-Cigs Devices')
    AND r.bu_fixed <> 'Unknown'
),
cal AS (
  SELECT c.calendar_date AS business_date,
         fw.fiscal_week_end_date AS week_end_date,
         CAST(fp.fiscal_year_key AS INTEGER) AS fiscal_year,
         CAST(fw.fiscal_week_number AS INTEGER) AS fiscal_week,
         c.calendar_date - 364 AS same_day_ly
  FROM calendar_date c
  JOIN fiscal_week fw ON c.fiscal_week_key = fw.fiscal_week_key
  JOIN fiscal_period fp ON fw.fiscal_period_key = fp.fiscal_period_key
  CROSS JOIN win
  WHERE c.calendar_date BETWEEN win.py_start AND win.end_date
),
scoped_cy AS (
  SELECT s.* FROM scoped s, win WHERE s.business_date BETWEEN win.cy_start AND win.end_date
),
scoped_py AS (
  SELECT s.* FROM scoped s, win WHERE s.business_date BETWEEN win.py_start AND win.py_end
),
aligned AS (
  SELECT p.* EXCLUDE (week_end_date, fiscal_year, fiscal_week),
         cal.business_date AS aligned_date, cal.week_end_date, cal.fiscal_year, cal.fiscal_week
  FROM scoped_py p JOIN cal ON p.business_date = cal.same_day_ly
)
