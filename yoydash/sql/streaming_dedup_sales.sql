-- uses: all_lines, latest
SELECT sale_line_id, loaded_at, single_units, sales_usd FROM latest
