WITH readings AS (
    SELECT lat, lng, date, if(avg_tmpr_c BETWEEN -90 AND 60, avg_tmpr_c + 0, NULL) AS usable,
           count(DISTINCT usable) OVER (PARTITION BY lat, lng, date) AS temperatures
    FROM reading_facts
    WHERE on_globe AND NOT (lat = 0 AND lng = 0) AND date IS NOT NULL
)
SELECT lat, lng, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) FILTER (temperatures > 0) AS usable_days,
       last_date - first_date + 1 - usable_days AS missing_days,
       count(DISTINCT date) FILTER (temperatures > 1) AS conflicting_days,
       count(usable) - usable_days AS surplus_rows,
       count(*) FILTER (usable IS NULL) AS unusable_rows
FROM readings GROUP BY lat, lng
