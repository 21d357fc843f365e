-- uses: windows, scope
SELECT sale_line_id, site_number, business_date, unified_category, business_unit, single_units, sales_usd
FROM scoped_cy
