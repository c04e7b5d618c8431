SELECT chars::INTEGER AS chars, left(long_geohash, chars) AS geohash, count(*) AS readings,
       min(wthr_date) AS first_date, max(wthr_date) AS last_date
FROM (SELECT *, unnest(range(1, 13)) AS chars FROM weather JOIN geohashes USING (lat, lng))
GROUP BY 1, 2
