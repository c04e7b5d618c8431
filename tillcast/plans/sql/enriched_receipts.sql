SELECT receipt_id, id, country, city, lat, lng, date, avg_tmpr_c, weather_country, weather_city,
       total_cost, discount, items_count, real_total_cost, order_size
FROM receipt_reading_pairs WHERE avg_tmpr_c > 0
