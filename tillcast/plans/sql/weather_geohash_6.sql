SELECT w.*, left(long_geohash, 6) AS geohash FROM weather w LEFT JOIN geohashes USING (lat, lng)
