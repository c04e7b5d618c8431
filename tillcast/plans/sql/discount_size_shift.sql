SELECT franchise_id, order_size,
       CASE WHEN ceil(real_total_cost / 10) > 10 THEN 'Large'
            WHEN ceil(real_total_cost / 10) > 3 THEN 'Medium'
            WHEN ceil(real_total_cost / 10) > 1 THEN 'Small'
            WHEN ceil(real_total_cost / 10) = 1 THEN 'Tiny' ELSE 'Erroneous' END AS real_order_size,
       count(*) AS sale_count, count(*) FILTER (discount > 0) AS discounted_count,
       sum(total_cost * discount) AS discount_amount
FROM sales WHERE year(date) = 2022 GROUP BY ALL
