-- uses: windows, scope, weekly, site_status
WITH days AS (
  SELECT DISTINCT site_number, effective_date FROM site_change
),
states AS (
  SELECT d.site_number, d.effective_date,
         (SELECT c.business_unit FROM site_change c WHERE c.site_number = d.site_number AND c.effective_date <= d.effective_date AND c.business_unit IS NOT NULL
          ORDER BY c.effective_date DESC, c.received_at DESC, c.business_unit DESC LIMIT 1) AS business_unit,
         (SELECT c.region FROM site_change c WHERE c.site_number = d.site_number AND c.effective_date <= d.effective_date AND c.region IS NOT NULL
          ORDER BY c.effective_date DESC, c.received_at DESC, c.region DESC LIMIT 1) AS region,
         (SELECT c.market FROM site_change c WHERE c.site_number = d.site_number AND c.effective_date <= d.effective_date AND c.market IS NOT NULL
          ORDER BY c.effective_date DESC, c.received_at DESC, c.market DESC LIMIT 1) AS market
  FROM days d
),
changed AS (
  SELECT s.* FROM states s
  WHERE NOT EXISTS (
    SELECT 1 FROM states p
    WHERE p.site_number = s.site_number AND p.business_unit IS NOT DISTINCT FROM s.business_unit
      AND p.region IS NOT DISTINCT FROM s.region AND p.market IS NOT DISTINCT FROM s.market
      AND p.effective_date = (SELECT max(q.effective_date) FROM days q WHERE q.site_number = s.site_number AND q.effective_date < s.effective_date))
)
SELECT c.site_number, row_number() OVER w AS version, c.effective_date AS valid_from,
       (lead(c.effective_date) OVER w - INTERVAL 1 DAY)::DATE AS valid_to, c.business_unit, c.region, c.market, t.same_site
FROM changed c LEFT JOIN site_status t ON t.site_number = c.site_number
WINDOW w AS (PARTITION BY c.site_number ORDER BY c.effective_date)
