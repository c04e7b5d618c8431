WITH areas AS (
    SELECT geohash, date, count(*) AS readings, round(avg(avg_tmpr_c), 9) AS mean_tmpr_c
    FROM usable_readings JOIN geohashes USING (lat, lng) GROUP BY ALL
)
SELECT id, geohash, date, coalesce(readings, 0) AS readings, mean_tmpr_c,
       count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
       count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
       count(*) FILTER (order_size = 'Small') AS small_orders,
       count(*) FILTER (order_size = 'Medium') AS medium_orders,
       count(*) FILTER (order_size = 'Large') AS large_orders,
       CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
           WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
           WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type
FROM receipt_facts JOIN geohashes USING (lat, lng) LEFT JOIN areas USING (geohash, date)
WHERE year(date) = 2022 AND id IS NOT NULL AND on_globe
GROUP BY 1, 2, 3, 4, 5
