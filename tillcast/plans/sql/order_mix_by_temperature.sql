SELECT franchise_id, (5 * floor(avg_tmpr_c / 5))::INTEGER AS band_from_c,
       count(DISTINCT (id, date)) FILTER (id IS NOT NULL) AS restaurant_days,
       count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
       count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
       count(*) FILTER (order_size = 'Small') AS small_orders,
       count(*) FILTER (order_size = 'Medium') AS medium_orders,
       count(*) FILTER (order_size = 'Large') AS large_orders,
       CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
           WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
           WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type
FROM receipts_with_temperature GROUP BY 1, 2
