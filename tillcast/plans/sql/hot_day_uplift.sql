SELECT id,
       count(*) FILTER (avg_tmpr_c > 25) AS hot_orders,
       count(*) FILTER (avg_tmpr_c <= 25) AS mild_orders,
       count(DISTINCT date) FILTER (avg_tmpr_c > 25) AS hot_days,
       count(DISTINCT date) FILTER (avg_tmpr_c <= 25) AS mild_days,
       (hot_orders / nullif(hot_days, 0)) / (mild_orders / nullif(mild_days, 0)) AS uplift
FROM receipts_with_temperature WHERE id IS NOT NULL AND avg_tmpr_c > 0 GROUP BY id
