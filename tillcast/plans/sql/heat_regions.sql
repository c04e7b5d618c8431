WITH RECURSIVE hot AS (
    SELECT date, geohash, max(avg_tmpr_c) AS peak,
           min(least(floor(lat / (180 / 1024)), 511)) AS y,
           min(least(floor(lng / (360 / 1024)), 511)) AS x
    FROM usable_readings JOIN geohashes USING (lat, lng) WHERE avg_tmpr_c > 25 GROUP BY ALL
),
links AS (
    SELECT a.date, a.geohash AS a, b.geohash AS b
    FROM hot a JOIN hot b ON a.date = b.date AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1023)
),
reach AS (
    SELECT date, a, b FROM links
    UNION SELECT r.date, r.a, l.b FROM reach r JOIN links l ON l.date = r.date AND l.a = r.b
),
regions AS (SELECT date, a AS geohash, min(b) AS region_id FROM reach GROUP BY ALL)
SELECT date AS wthr_date, region_id, count(DISTINCT geohash) AS cells, max(peak) AS peak_tmpr_c,
       count(DISTINCT id) AS restaurant_count
FROM regions JOIN hot USING (date, geohash)
LEFT JOIN (FROM listings JOIN geohashes USING (lat, lng) WHERE on_globe) USING (geohash)
GROUP BY ALL
