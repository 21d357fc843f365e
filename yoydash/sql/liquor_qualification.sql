-- uses: windows, scope, weekly, status
SELECT site_number, week_end_date, unified_sub_category, liquor_site_cy, liquor_site_py
FROM qualified WHERE unified_category = 'Liquor'
