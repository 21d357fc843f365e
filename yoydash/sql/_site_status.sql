site_status AS (
  SELECT site_number,
         CASE WHEN coalesce(sum(units_cy), 0) <> 0 AND coalesce(sum(units_py), 0) <> 0 THEN 'Same Site'
              WHEN coalesce(sum(units_cy), 0) <> 0 THEN 'CY Only' ELSE 'PY Only' END AS same_site,
         coalesce(sum(sales_cy), 0)::DECIMAL(38,2) AS sales_cy, coalesce(sum(sales_py), 0)::DECIMAL(38,2) AS sales_py
  FROM weekly GROUP BY ALL
)
