WITH places AS (SELECT DISTINCT id, lat, lng FROM listings WHERE id IS NOT NULL AND on_globe),
sites AS (SELECT DISTINCT lat, lng FROM reading_facts WHERE on_globe),
nearest AS (
    SELECT p.*, s.lat AS site_lat, s.lng AS site_lng,
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.lat))
               * pow(sin(radians(s.lng - p.lng) / 2), 2)))))::BIGINT AS distance_m,
           row_number() OVER (PARTITION BY p.id, p.lat, p.lng ORDER BY distance_m, s.lat, s.lng) AS n
    FROM places p JOIN sites s ON s.lat BETWEEN p.lat - 1 AND p.lat + 1
    WHERE distance_m <= 50000 QUALIFY n <= 3
)
SELECT id, lat, lng, coalesce(n, 0)::INTEGER AS site_rank, site_lat, site_lng, distance_m
FROM places LEFT JOIN nearest USING (id, lat, lng)
