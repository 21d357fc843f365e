SELECT DISTINCT s.sale_line_id, s.site_number, s.business_date, s.product_key, s.single_units, s.sales_usd, s.loaded_at,
       c.from_date, c.to_date, c.reason
FROM pos_sales s
JOIN site_calendar c ON c.site_number = s.site_number AND c.status = 'Closed'
 AND s.business_date BETWEEN c.from_date AND coalesce(c.to_date, DATE '9999-12-31')
