SELECT country, threshold_c::INTEGER AS threshold_c, count(*) AS total_rows,
       count(*) FILTER (avg_tmpr_c > threshold_c) AS promo_rows,
       count(DISTINCT (id, date))
           FILTER (avg_tmpr_c > threshold_c AND id IS NOT NULL AND date IS NOT NULL) AS promo_days
FROM (SELECT *, unnest(range(20, 31)) AS threshold_c FROM report_feed) GROUP BY 1, 2
