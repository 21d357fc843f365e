-- uses: windows, scope
SELECT sale_line_id, site_number, region, business_unit_raw, bu_fixed AS business_unit FROM repaired
