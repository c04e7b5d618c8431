WITH observed AS (
    SELECT franchise_id, id, avg_tmpr_c AS x, count(*) AS y FROM receipts_with_temperature
    WHERE franchise_id IS NOT NULL AND id IS NOT NULL
    GROUP BY franchise_id, id, cell_lat, cell_lng, date, avg_tmpr_c
),
centred AS (
    SELECT franchise_id, id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
           x > min(x) OVER own AS varies
    FROM observed WINDOW own AS (PARTITION BY franchise_id, id)
),
slopes AS (
    SELECT franchise_id, if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS slope
    FROM centred GROUP BY franchise_id
)
SELECT franchise_id, count(*) AS observations, count(DISTINCT id) AS restaurant_count,
       round(slope, 6) AS orders_per_degree, round(sqrt(avg(pow(dy - slope * dx, 2))), 6) AS rmse
FROM centred JOIN slopes USING (franchise_id) GROUP BY franchise_id, slope
