-- uses: windows, scope, weekly
SELECT w.site_number, w.week_end_date, w.product_key,
       coalesce(f.wine_fixture, 'No') AS wine_fixture, coalesce(f.pb_rack, 'No') AS pb_rack,
       coalesce(f.breezer_cooler, 'No') AS breezer_cooler,
       coalesce(f.standing_cooler, 'No') AS standing_cooler,
       coalesce(f.fixture_group, 'None') AS fixture_group, w.sales_cy
FROM weekly w LEFT JOIN site_fixture f ON w.site_number = f.site_number
