-- uses: windows, scope, weekly, status, fact
SELECT DISTINCT week_end_date, fiscal_year, fiscal_week, fiscal_year_week FROM fact
