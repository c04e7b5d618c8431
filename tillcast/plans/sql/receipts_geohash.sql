SELECT r.*, geohash FROM receipts r LEFT JOIN geohashes USING (lat, lng)
