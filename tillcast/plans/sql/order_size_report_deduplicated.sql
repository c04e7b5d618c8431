SELECT id, cell_lat AS lat, cell_lng AS lng, date, avg_tmpr_c,
       count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
       count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
       count(*) FILTER (order_size = 'Small') AS small_orders,
       count(*) FILTER (order_size = 'Medium') AS medium_orders,
       count(*) FILTER (order_size = 'Large') AS large_orders,
       CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
           WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
           WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type
FROM (SELECT DISTINCT * FROM receipts_with_temperature)
WHERE id IS NOT NULL AND avg_tmpr_c > 0
GROUP BY 1, 2, 3, 4, 5
