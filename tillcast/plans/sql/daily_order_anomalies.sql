WITH busy AS (
    SELECT id, date, count(*) AS n FROM receipt_facts
    WHERE year(date) = 2022 AND id IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM busy GROUP BY id
),
days AS (
    SELECT id, date, coalesce(n, 0) AS order_count,
           quantile_disc(coalesce(n, 0), 0.5) OVER (PARTITION BY id, isodow(date)) AS usual_count
    FROM calendar LEFT JOIN busy USING (id, date)
)
SELECT *, quantile_disc(abs(order_count - usual_count), 0.5) OVER weekday AS spread,
       if(order_count > usual_count, 'high', 'low') AS direction
FROM days
WINDOW weekday AS (PARTITION BY id, isodow(date))
QUALIFY count(*) OVER weekday >= 5 AND abs(order_count - usual_count) > 5 * greatest(spread, 1)
