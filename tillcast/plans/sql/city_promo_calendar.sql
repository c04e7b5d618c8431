SELECT country, city, date_trunc('month', wthr_date)::DATE AS month_start,
       count(*) AS observed_days, count(*) FILTER (c > 25) AS promo_days,
       count(*) FILTER (c <= 0) AS freezing_days,
       min(c) AS min_tmpr_c, max(c) AS max_tmpr_c, round(avg(c), 9) AS mean_tmpr_c
FROM (SELECT lower(trim(country, ' ')) AS country, lower(trim(city, ' ')) AS city, wthr_date,
             max(avg_tmpr_c) AS c
      FROM weather
      WHERE country || city IS NOT NULL AND wthr_date IS NOT NULL AND avg_tmpr_c BETWEEN -90 AND 60
      GROUP BY 1, 2, 3)
GROUP BY ALL
