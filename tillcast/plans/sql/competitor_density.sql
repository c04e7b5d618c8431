WITH places AS (
    SELECT DISTINCT id, franchise_id, lat, lng FROM listings
    WHERE id IS NOT NULL AND franchise_id IS NOT NULL AND plausible
),
near AS (
    SELECT a.*, b.id AS other_id, b.franchise_id != a.franchise_id AS is_rival,
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(b.lng - a.lng) / 2), 2)))))::BIGINT AS distance_m
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE a.id != b.id AND distance_m <= 1000
)
SELECT id, franchise_id, lat, lng,
       count(DISTINCT other_id) FILTER (is_rival) AS rivals,
       count(DISTINCT other_id) FILTER (NOT is_rival) AS siblings,
       min(distance_m) FILTER (is_rival) AS nearest_rival_m
FROM places LEFT JOIN near USING (id, franchise_id, lat, lng) GROUP BY ALL
