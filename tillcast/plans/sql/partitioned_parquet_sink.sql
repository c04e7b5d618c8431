SELECT nullif(id, '') AS id, nullif(franchise_id, '') AS franchise_id,
       nullif(franchise_name, '') AS franchise_name,
       nullif(restaurant_franchise_id, '') AS restaurant_franchise_id,
       nullif(country, '') AS country, nullif(city, '') AS city, lat, lng
FROM (SELECT *, 1 AS delivery FROM restaurants UNION ALL SELECT *, 2 FROM restaurant_resends)
QUALIFY delivery = max(delivery) OVER (PARTITION BY nullif(country, ''), nullif(city, ''))
