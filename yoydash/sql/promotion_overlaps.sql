-- uses: windows, scope
WITH sold AS (
  SELECT site_number, product_key, promotion_key, business_date, sales_usd FROM scoped_cy WHERE promotion_key IS NOT NULL
),
runs AS (
  SELECT site_number, product_key, promotion_key, min(business_date) AS first_day, max(business_date) AS last_day FROM sold GROUP BY ALL
),
days AS (
  SELECT site_number, product_key, d::DATE AS day, count(*) AS n
  FROM runs, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS s(d) GROUP BY ALL HAVING count(*) >= 2
),
numbered AS (
  SELECT *, day - row_number() OVER (PARTITION BY site_number, product_key ORDER BY day)::INTEGER AS island FROM days
),
periods AS (
  SELECT site_number, product_key, min(day) AS from_date, max(day) AS to_date, max(n) AS most_at_once FROM numbered
  GROUP BY site_number, product_key, island
)
SELECT p.site_number, p.product_key, p.from_date, p.to_date,
       (SELECT count(*) FROM runs r WHERE r.site_number = p.site_number AND r.product_key = p.product_key
          AND r.first_day <= p.to_date AND r.last_day >= p.from_date) AS promotions,
       p.most_at_once,
       coalesce((SELECT sum(sales_usd) FROM sold s WHERE s.site_number = p.site_number AND s.product_key = p.product_key
          AND s.business_date BETWEEN p.from_date AND p.to_date), 0) AS sales_usd
FROM periods p
