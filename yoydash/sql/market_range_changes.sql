-- uses: windows, scope
WITH sold AS (
  SELECT market, product_key, bool_or(y = 1) AS now, bool_or(y = 0) AS before
  FROM (SELECT market, product_key, 1 AS y FROM scoped_cy UNION ALL SELECT market, product_key, 0 FROM scoped_py) b GROUP BY ALL
)
SELECT market, count(*) FILTER (now AND before) AS kept, count(*) FILTER (before AND NOT now) AS dropped,
       count(*) FILTER (now AND NOT before) AS added
FROM sold GROUP BY ALL
