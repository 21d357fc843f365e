fact_bc AS (
  SELECT b.*, st.same_site
  FROM (SELECT w.*, CASE WHEN w.unified_category = 'Beer' THEN w.manufacturer ELSE w.brand END AS brand_desc
        FROM weekly w) b
  LEFT JOIN brand_mapping m
    ON b.brand_desc = m.brand_desc AND b.country = m.country AND b.unified_category = m.category
  LEFT JOIN site_fixture f ON b.site_number = f.site_number
  JOIN status st
    ON b.week_end_date = st.week_end_date AND b.site_number = st.site_number
   AND b.unified_sub_category = st.unified_sub_category AND b.unified_category = st.unified_category
)
