-- uses: validated, latest
SELECT sale_line_id, site_number, business_date, product_key, single_units, sales_usd, loaded_at FROM latest
