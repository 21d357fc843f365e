SELECT site_number, week_end_date, unified_category, count(*) AS line_count, sum(single_units) AS units,
       sum(sales_usd) AS sales
FROM pos_sales GROUP BY site_number, week_end_date, unified_category
