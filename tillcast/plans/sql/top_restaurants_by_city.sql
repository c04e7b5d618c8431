SELECT country, city,
       row_number() OVER (PARTITION BY country, city ORDER BY round(revenue, 2) DESC, id)::INTEGER
           AS city_rank,
       id, sale_count, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY country, city), 0) AS city_share
FROM (SELECT country, city, id, count(*) AS sale_count, sum(real_total_cost) AS revenue
      FROM sales WHERE year(date) = 2022 AND country || city || id IS NOT NULL GROUP BY ALL)
QUALIFY city_rank <= 3
