SELECT sale_line_id, concat_ws('||', upc, item_desc) AS item_upc_desc, trim(brand) AS brand FROM pos_sales
