SELECT *,
       sum(revenue) OVER (PARTITION BY id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
           AS revenue_7d,
       sum(revenue) OVER (PARTITION BY id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
           AS revenue_28d,
       sum(revenue) OVER (PARTITION BY id, year(date) ORDER BY date) AS revenue_ytd
FROM (SELECT id, date, count(*) AS sale_count, sum(real_total_cost) AS revenue
      FROM sales WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
