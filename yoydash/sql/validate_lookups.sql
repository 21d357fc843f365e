-- uses: windows, scope
SELECT 'franchise' AS lookup,
       coalesce(CAST(site_number AS VARCHAR), '') || '|' || coalesce(CAST(region_id AS VARCHAR), '') AS key_text,
       count(*) AS row_count
FROM franchise GROUP BY site_number, region_id HAVING count(*) > 1
UNION ALL
SELECT 'brand_mapping',
       coalesce(brand_desc, '') || '|' || coalesce(country, '') || '|' || coalesce(category, ''), count(*)
FROM brand_mapping GROUP BY brand_desc, country, category HAVING count(*) > 1
UNION ALL
SELECT 'site_fixture', coalesce(CAST(site_number AS VARCHAR), ''), count(*)
FROM site_fixture GROUP BY site_number HAVING count(*) > 1
