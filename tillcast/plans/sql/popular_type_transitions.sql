WITH days AS (
    SELECT franchise_id, id, date,
           count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
           count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
           count(*) FILTER (order_size = 'Small') AS small_orders,
           count(*) FILTER (order_size = 'Medium') AS medium_orders,
           count(*) FILTER (order_size = 'Large') AS large_orders,
           CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
               WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
               WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS popular
    FROM receipt_facts WHERE year(date) = 2022 GROUP BY 1, 2, 3
)
SELECT a.franchise_id, a.popular AS from_type, b.popular AS to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.franchise_id, a.popular) AS share
FROM days a JOIN days b ON b.franchise_id = a.franchise_id AND b.id = a.id AND b.date = a.date + 1
GROUP BY 1, 2, 3
