WITH RECURSIVE places AS (SELECT id, lat, lng FROM listings WHERE id IS NOT NULL AND plausible),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat))
              * pow(sin(radians(b.lng - a.lng) / 2), 2)))))::BIGINT <= 500
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS id, min(b) AS district_id, count(*) AS district_size FROM reach GROUP BY a
