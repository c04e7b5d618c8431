WITH variants AS (
    SELECT country, city, id, bool_or(NOT resent) AS in_old, bool_or(resent) AS in_new
    FROM (SELECT *, false AS resent FROM restaurants
          UNION ALL SELECT *, true FROM restaurant_resends)
    SEMI JOIN restaurant_resends USING (country, city)
    WHERE id IS NOT NULL
    GROUP BY country, city, id, franchise_id, franchise_name, restaurant_franchise_id, lat, lng
)
SELECT country, city, id,
       count(*) FILTER (in_old) AS old_variants, count(*) FILTER (in_new) AS new_variants,
       CASE WHEN old_variants = 0 THEN 'added' WHEN new_variants = 0 THEN 'removed'
            WHEN bool_and(in_old = in_new) THEN 'unchanged' ELSE 'changed' END AS status
FROM variants GROUP BY country, city, id
