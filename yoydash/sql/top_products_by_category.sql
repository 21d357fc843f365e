-- uses: windows, scope, weekly
SELECT unified_category, CAST(product_rank AS INTEGER) AS product_rank, product_key, sales_cy FROM (
  SELECT unified_category, product_key, sales_cy,
         row_number() OVER (PARTITION BY unified_category ORDER BY sales_cy DESC, product_key ASC) AS product_rank
  FROM (SELECT unified_category, product_key, coalesce(sum(sales_cy), 0) AS sales_cy
        FROM weekly WHERE product_key IS NOT NULL GROUP BY ALL) t
) r WHERE product_rank <= 10
