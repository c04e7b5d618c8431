WITH areas AS (
    SELECT lat, lng, chars, left(long_geohash, chars) AS area
    FROM (SELECT *, unnest([3, 4, 5]) AS chars FROM geohashes)
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
),
r AS (SELECT *, row_number() OVER () AS listing FROM restaurants JOIN areas USING (lat, lng)),
w AS (SELECT * FROM weather JOIN areas USING (lat, lng)),
pairs AS (
    SELECT chars, listing, CASE WHEN w.lat IS NOT NULL THEN
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(w.lat - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(w.lat))
               * pow(sin(radians(w.lng - r.lng) / 2), 2)))))::BIGINT END AS distance_m
    FROM r LEFT JOIN w USING (chars, area)
)
SELECT chars,
       count(DISTINCT listing) FILTER (distance_m IS NOT NULL) AS matched_restaurants,
       count(listing) FILTER (distance_m IS NULL) AS unmatched_restaurants,
       count(distance_m) AS pairs,
       avg(distance_m) AS mean_distance_m, max(distance_m) AS max_distance_m
FROM (SELECT unnest([3, 4, 5]) AS chars) LEFT JOIN pairs USING (chars)
GROUP BY chars
