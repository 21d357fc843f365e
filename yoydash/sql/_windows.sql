params AS (
  SELECT DATE '2026-11-04' AS as_of
),
win AS (
  SELECT as_of,
         as_of - CAST(dayofweek(as_of) AS INTEGER) AS end_date,
         as_of - CAST(dayofweek(as_of) AS INTEGER) - 364 AS cy_start,
         as_of - CAST(dayofweek(as_of) AS INTEGER) - 364 AS py_end,
         as_of - CAST(dayofweek(as_of) AS INTEGER) - 728 AS py_start
  FROM params
)
