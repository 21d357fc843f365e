-- uses: windows, scope
SELECT site_number, business_unit_raw, count(*) AS dropped_rows, sum(sales_usd) AS dropped_sales
FROM repaired, win
WHERE unified_category IN ('Beer', 'Wine', 'Liquor', 'Cigarettes', 'Instant Lottery Sales',
                           'Online Lotto Sales', 'Other Tobacco Products', 'E-Cigs Pods', 'E-Cigs Devices')
  AND business_date BETWEEN win.py_start AND win.end_date
  AND (bu_fixed IS NULL OR bu_fixed = 'Unknown')
GROUP BY site_number, business_unit_raw
