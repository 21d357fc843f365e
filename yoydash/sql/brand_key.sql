SELECT unified_category, manufacturer, brand,
       CASE WHEN unified_category = 'Beer' THEN manufacturer ELSE trim(brand) END AS brand_desc
FROM (SELECT DISTINCT unified_category, manufacturer, brand FROM pos_sales) d
