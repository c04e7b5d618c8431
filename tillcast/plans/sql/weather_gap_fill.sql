WITH spans AS (
    SELECT *, lead(date) OVER cell - date AS days, lead(avg_tmpr_c) OVER cell AS next_c
    FROM cell_temperatures WINDOW cell AS (PARTITION BY cell_lat, cell_lng ORDER BY date)
)
SELECT cell_lat AS lat, cell_lng AS lng, date AS wthr_date, avg_tmpr_c, false AS filled
FROM cell_temperatures
UNION ALL
SELECT cell_lat, cell_lng, date + step::INTEGER,
       round(avg_tmpr_c + (next_c - avg_tmpr_c) * step / days, 9), true
FROM (SELECT *, unnest(range(1, days)) AS step FROM spans WHERE days <= 8)
