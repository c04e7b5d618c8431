WITH hot AS (
    SELECT *,
           date - row_number() OVER (PARTITION BY cell_lat, cell_lng ORDER BY date)::INTEGER AS run
    FROM cell_temperatures WHERE avg_tmpr_c > 25
),
spells AS (
    SELECT cell_lat AS lat, cell_lng AS lng, min(date) AS start_date, max(date) AS end_date,
           count(*)::INTEGER AS spell_days, max(avg_tmpr_c) AS peak_tmpr_c
    FROM hot GROUP BY cell_lat, cell_lng, run HAVING count(*) >= 3
)
SELECT s.*, count(r.date) AS order_count
FROM spells s LEFT JOIN (FROM receipt_facts WHERE on_globe) r
    ON r.cell_lat = s.lat AND r.cell_lng = s.lng AND r.date BETWEEN s.start_date AND s.end_date
GROUP BY ALL
