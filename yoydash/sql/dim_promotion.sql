-- uses: windows, scope, weekly, status, fact
SELECT DISTINCT promotion_key, promotion_id, promotion_desc, promotion_type FROM fact
