WITH fates AS (
    SELECT id, CASE
        WHEN date_time IS NULL THEN 'no_date'
        WHEN year(date_time) != 2022 THEN 'other_year'
        WHEN lat IS NULL OR lng IS NULL THEN 'no_location'
        WHEN NOT EXISTS (FROM reading_facts w WHERE w.date = r.date
            AND w.cell_lat = r.cell_lat AND w.cell_lng = r.cell_lng) THEN 'no_weather'
        WHEN NOT EXISTS (FROM reading_facts w WHERE w.date = r.date AND w.avg_tmpr_c > 0
            AND w.cell_lat = r.cell_lat AND w.cell_lng = r.cell_lng) THEN 'not_warm'
        ELSE 'reported' END AS fate
    FROM receipt_facts r
)
SELECT id,
       count(*) FILTER (fate = 'no_date') AS no_date,
       count(*) FILTER (fate = 'other_year') AS other_year,
       count(*) FILTER (fate = 'no_location') AS no_location,
       count(*) FILTER (fate = 'no_weather') AS no_weather,
       count(*) FILTER (fate = 'not_warm') AS not_warm,
       count(*) FILTER (fate = 'reported') AS reported
FROM fates GROUP BY id
