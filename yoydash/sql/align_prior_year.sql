-- uses: windows, scope
SELECT sale_line_id, site_number, business_date, aligned_date, week_end_date, fiscal_year, fiscal_week,
       package_qty, sales_usd
FROM aligned
