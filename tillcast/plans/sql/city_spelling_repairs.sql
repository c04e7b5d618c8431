SELECT country, city, count(*) AS listings,
       first(country) OVER by_use AS usual_country, first(city) OVER by_use AS usual_city
FROM restaurants
WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, city
WINDOW by_use AS (
    PARTITION BY lower(trim(country, ' ')), lower(trim(city, ' '))
    ORDER BY count(*) DESC, country, city)
QUALIFY country != usual_country OR city != usual_city
