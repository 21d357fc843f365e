branded AS (
  SELECT w.*, CASE WHEN w.unified_category = 'Beer' THEN w.manufacturer ELSE w.brand END AS brand_desc
  FROM weekly w
),
fact AS (
  SELECT b.*,
         coalesce(m.brand_group, 'Other') AS brand_group,
         coalesce(f.wine_fixture, 'No') AS wine_fixture,
         coalesce(f.pb_rack, 'No') AS pb_rack,
         coalesce(f.breezer_cooler, 'No') AS breezer_cooler,
         coalesce(f.standing_cooler, 'No') AS standing_cooler,
         coalesce(f.fixture_group, 'None') AS fixture_group,
         st.same_site,
         concat_ws('|', b.fiscal_year, b.fiscal_week) AS fiscal_year_week,
         concat_ws('|', b.site_number, b.week_end_date) AS site_week_key
  FROM branded b
  LEFT JOIN brand_mapping m
    ON b.brand_desc = m.brand_desc AND b.country = m.country AND b.unified_category = m.category
  LEFT JOIN site_fixture f ON b.site_number = f.site_number
  JOIN status st
    ON b.week_end_date = st.week_end_date AND b.site_number = st.site_number
   AND b.unified_sub_category = st.unified_sub_category
)
