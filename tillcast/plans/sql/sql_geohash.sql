SELECT receipt_id, r.lat, r.lng, geohash FROM receipts r LEFT JOIN geohashes USING (lat, lng)
