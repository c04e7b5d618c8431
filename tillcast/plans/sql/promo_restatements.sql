WITH latest AS (
    SELECT * FROM weather_revisions
    QUALIFY row_number() OVER (
        PARTITION BY lat, lng, wthr_date ORDER BY issued_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT floor(lat * 100 + 0.5) / 100 AS cell_lat, floor(lng * 100 + 0.5) / 100 AS cell_lng,
           wthr_date AS date, max(avg_tmpr_c) AS new_tmpr_c
    FROM (FROM weather ANTI JOIN latest USING (lat, lng, wthr_date)
          UNION ALL BY NAME FROM latest WHERE NOT withdrawn)
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND avg_tmpr_c BETWEEN -90 AND 60
    GROUP BY 1, 2, 3
)
SELECT id, cell_lat AS lat, cell_lng AS lng, date, avg_tmpr_c AS old_tmpr_c, new_tmpr_c,
       coalesce(new_tmpr_c > 25, false) AS promo_cold_drinks, count(*) AS receipt_rows
FROM receipt_facts
LEFT JOIN cell_temperatures USING (cell_lat, cell_lng, date)
LEFT JOIN revised USING (cell_lat, cell_lng, date)
WHERE id IS NOT NULL AND on_globe AND promo_cold_drinks != coalesce(avg_tmpr_c > 25, false)
GROUP BY 1, 2, 3, 4, 5, 6
