WITH w AS (
    SELECT cell_lat AS lat, cell_lng AS lng, date,
           count(*) AS readings, count(DISTINCT avg_tmpr_c) AS temperatures
    FROM reading_facts WHERE avg_tmpr_c > 0 AND year(date) = 2022 GROUP BY 1, 2, 3
),
r AS (
    SELECT cell_lat AS lat, cell_lng AS lng, date, count(*) AS receipt_rows
    FROM receipt_facts GROUP BY 1, 2, 3
)
SELECT *, receipt_rows * (readings - 1) AS excess_orders
FROM w JOIN r USING (lat, lng, date) WHERE readings > 1
