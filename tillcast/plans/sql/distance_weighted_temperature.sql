WITH days AS (
    SELECT DISTINCT id, lat, lng, date FROM receipt_facts
    WHERE year(date) = 2022 AND id IS NOT NULL AND on_globe
),
site_days AS (SELECT lat, lng, date, max(avg_tmpr_c) AS c FROM usable_readings GROUP BY ALL),
near AS (
    SELECT p.*, s.c,
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.lat))
               * pow(sin(radians(s.lng - p.lng) / 2), 2)))))::BIGINT AS distance_m,
           1 / pow(greatest(distance_m, 100), 2) AS weight
    FROM days p JOIN site_days s ON s.date = p.date AND s.lat BETWEEN p.lat - 1 AND p.lat + 1
    WHERE distance_m <= 25000
)
SELECT id, lat, lng, date, count(c) AS sites,
       round(sum(weight * c) / sum(weight), 9) AS estimated_tmpr_c
FROM days LEFT JOIN near USING (id, lat, lng, date) GROUP BY ALL
