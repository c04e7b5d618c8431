SELECT ['restaurant', 'city', 'country', 'total'][1 + bit_count(grouping(country, city, id))]
           AS level,
       country, city, id,
       count(*) AS sale_count, sum(total_cost) AS gross, sum(real_total_cost) AS revenue
FROM sales WHERE year(date) = 2022
GROUP BY ROLLUP (country, city, id) HAVING count(*) > 0
