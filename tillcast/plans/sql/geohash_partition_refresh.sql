WITH resent AS (
    SELECT nullif(r.country, '') AS country, nullif(r.city, '') AS city, nullif(r.id, '') AS id,
           r.geohash, w.wthr_date
    FROM (FROM restaurant_resends JOIN geohashes USING (lat, lng)) r
    LEFT JOIN (FROM weather JOIN geohashes USING (lat, lng)) w USING (geohash)
),
kept AS (
    SELECT country, city, id, geohash, wthr_date
    FROM area_weather a ANTI JOIN (SELECT DISTINCT country, city FROM resent) r
        ON a.country IS NOT DISTINCT FROM r.country AND a.city IS NOT DISTINCT FROM r.city
)
SELECT country, city, id, geohash, count(*) AS stored_rows, max(wthr_date) AS last_wthr_date
FROM (FROM kept UNION ALL FROM resent) GROUP BY ALL
