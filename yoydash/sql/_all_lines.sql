candidates AS (SELECT * FROM pos_sales)
