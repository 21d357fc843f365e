-- uses: windows, scope, weekly, status
SELECT site_number, week_end_date, unified_category, unified_sub_category, units_cy, units_py,
       sales_cy, sales_py, tb_sales_cy, tb_sales_py,
       coalesce(CAST(tb_sales_cy AS DOUBLE) / nullif(CAST(sales_cy AS DOUBLE), 0), 0) AS tb_prcnt_cy,
       coalesce(CAST(tb_sales_py AS DOUBLE) / nullif(CAST(sales_py AS DOUBLE), 0), 0) AS tb_prcnt_py
FROM tb
