SELECT w.*, geohash FROM weather w LEFT JOIN geohashes USING (lat, lng)
