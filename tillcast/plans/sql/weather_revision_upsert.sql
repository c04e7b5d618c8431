WITH latest AS (
    SELECT * FROM weather_revisions
    QUALIFY row_number() OVER (
        PARTITION BY lat, lng, wthr_date ORDER BY issued_at DESC, revision_id DESC) = 1
),
merged AS (
    SELECT lat, lng, wthr_date, avg_tmpr_c, revision_id FROM latest WHERE NOT withdrawn
    UNION ALL
    SELECT lat, lng, wthr_date, max(avg_tmpr_c) FILTER (avg_tmpr_c BETWEEN -90 AND 60), NULL
    FROM weather ANTI JOIN latest USING (lat, lng, wthr_date) GROUP BY 1, 2, 3
)
SELECT * FROM merged WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND wthr_date IS NOT NULL
