WITH places AS (
    SELECT DISTINCT id, geohash FROM listings JOIN geohashes USING (lat, lng)
    WHERE id IS NOT NULL AND on_globe
),
uncovered AS (
    SELECT *, date - row_number() OVER (PARTITION BY geohash ORDER BY date)::INTEGER AS run
    FROM (SELECT geohash, DATE '2022-01-01' + unnest(range(365))::INTEGER AS date
          FROM (SELECT DISTINCT geohash FROM places))
    ANTI JOIN (FROM usable_readings JOIN geohashes USING (lat, lng)) USING (geohash, date)
),
gaps AS (SELECT geohash, count(*) AS days, min(date) AS start FROM uncovered GROUP BY geohash, run)
SELECT id, geohash, (365 - coalesce(sum(days), 0))::INTEGER AS covered_days,
       coalesce(max(days), 0)::INTEGER AS longest_gap_days,
       first(start ORDER BY days DESC, start) AS gap_start
FROM places LEFT JOIN gaps USING (geohash) GROUP BY id, geohash
