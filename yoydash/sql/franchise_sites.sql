-- uses: windows, scope
SELECT site_number, region_id, division_desc, bu_simplified_name FROM franchise
