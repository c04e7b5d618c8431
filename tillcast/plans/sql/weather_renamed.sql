SELECT lng AS weather_lng, lat AS weather_lat, avg_tmpr_c, wthr_date,
       city AS weather_city, country AS weather_country
FROM weather
