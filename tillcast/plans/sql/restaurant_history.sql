WITH days AS (
    SELECT id, date, franchise_id, lat, lng FROM receipt_facts
    WHERE id || franchise_id IS NOT NULL AND date IS NOT NULL
        AND on_globe AND NOT (lat = 0 AND lng = 0)
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY id, date ORDER BY count(*) DESC, franchise_id, lat, lng) = 1
),
changes AS (
    SELECT * FROM days
    QUALIFY (franchise_id, lat, lng)
        IS DISTINCT FROM lag((franchise_id, lat, lng)) OVER (PARTITION BY id ORDER BY date)
)
SELECT id, (row_number() OVER by_day)::INTEGER AS version_no, franchise_id, lat, lng,
       date AS valid_from, lead(date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY id ORDER BY date)
