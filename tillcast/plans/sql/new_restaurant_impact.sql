WITH taken AS (
    FROM receipt_facts
    WHERE id IS NOT NULL AND franchise_id IS NOT NULL AND country IS NOT NULL AND on_globe
      AND NOT (lat = 0 AND lng = 0) AND date != DATE '2000-01-01'
),
details AS (
    SELECT id, franchise_id, country, lat, lng FROM taken GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY count(*) DESC, franchise_id, country, lat, lng) = 1
),
days AS (SELECT id, date, count(*) AS n FROM taken GROUP BY ALL),
ids AS (
    FROM details
    JOIN (SELECT id, min(date) AS opened_on, max(date) AS last_day FROM days GROUP BY id) USING (id)
),
pairs AS (
    SELECT a.id, a.opened_on, b.id AS other, a.franchise_id = b.franchise_id AS sibling,
           round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(a.lng - b.lng) / 2), 2))))) <= 1000 AS near,
           a.country = b.country AND NOT near AS control
    FROM ids a JOIN ids b ON b.opened_on <= a.opened_on - 28 AND b.last_day >= a.opened_on + 27
)
SELECT p.id, opened_on, count(DISTINCT other) FILTER (near) AS neighbours,
       count(DISTINCT other) FILTER (near AND sibling) AS siblings,
       coalesce(sum(n) FILTER (near AND date < opened_on), 0)::BIGINT AS orders_before,
       coalesce(sum(n) FILTER (near AND date >= opened_on), 0)::BIGINT AS orders_after,
       coalesce(sum(n) FILTER (control AND date < opened_on), 0)::BIGINT AS control_before,
       coalesce(sum(n) FILTER (control AND date >= opened_on), 0)::BIGINT AS control_after,
       (orders_after / nullif(orders_before, 0))
           / nullif(control_after / nullif(control_before, 0), 0) AS impact
FROM pairs p LEFT JOIN days d ON d.id = other AND date BETWEEN opened_on - 28 AND opened_on + 27
GROUP BY p.id, opened_on HAVING neighbours > 0
