SELECT product_key, item_desc, min(business_date) AS first_seen, max(business_date) AS last_seen,
       count(*) AS line_count
FROM pos_sales
WHERE item_desc IS NOT NULL
  AND product_key IN (SELECT product_key FROM pos_sales WHERE item_desc IS NOT NULL
                      GROUP BY product_key HAVING count(DISTINCT item_desc) > 1)
GROUP BY product_key, item_desc
