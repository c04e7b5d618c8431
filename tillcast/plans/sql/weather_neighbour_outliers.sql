WITH readings AS (
    SELECT DISTINCT lat, lng, wthr_date, avg_tmpr_c, left(geohash, 3) AS geohash
    FROM reading_facts JOIN geohashes USING (lat, lng) WHERE on_globe AND isfinite(avg_tmpr_c)
)
SELECT a.*, count(*) AS peers, quantile_disc(b.avg_tmpr_c, 0.5) AS median_tmpr_c
FROM readings a
JOIN (SELECT *, wthr_date + unnest([-1, 0, 1]) AS beside FROM readings) b
    ON b.geohash = a.geohash AND b.beside = a.wthr_date
GROUP BY ALL HAVING peers >= 3 AND abs(a.avg_tmpr_c - median_tmpr_c) > 10
