SELECT source, country,
       count(lat + lng) AS kept_rows,
       count(*) - count(lat + lng) AS dropped_rows,
       count(lat + lng) FILTER (isnan(lat) OR isnan(lng) OR abs(lat) > 90 OR abs(lng) > 180
           OR (lat = 0 AND lng = 0)) AS suspect_rows
FROM (SELECT 'restaurants' AS source, country, lat, lng FROM restaurants
      UNION ALL SELECT 'receipts', country, lat, lng FROM receipts
      UNION ALL SELECT 'weather', country, lat, lng FROM weather)
GROUP BY source, country
