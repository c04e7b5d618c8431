WITH waits AS (
    SELECT country, (issued_at::DATE - wthr_date)::INTEGER AS wait_days
    FROM weather_revisions
    WHERE abs(lat::TEXT::DOUBLE) <= 90 AND abs(lng::TEXT::DOUBLE) <= 180 AND wthr_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lat, lng, wthr_date ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT DISTINCT country, wait_days,
       count(*) OVER (PARTITION BY country, wait_days) AS site_days,
       cume_dist() OVER (PARTITION BY country ORDER BY wait_days) AS settled_share
FROM waits
