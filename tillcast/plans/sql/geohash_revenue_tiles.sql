WITH tiled AS (
    SELECT chars::INTEGER AS chars, left(long_geohash, chars) AS geohash,
           id, franchise_id, real_total_cost
    FROM (SELECT *, unnest(range(2, 7)) AS chars FROM sales JOIN geohashes USING (lat, lng))
    WHERE year(date) = 2022 AND on_globe
),
leaders AS (
    SELECT chars, geohash, franchise_id AS top_franchise_id
    FROM tiled WHERE franchise_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY chars, geohash ORDER BY count(*) DESC, franchise_id) = 1
)
SELECT chars, geohash, count(*) AS sale_count, sum(real_total_cost) AS revenue,
       count(DISTINCT id) AS restaurant_count, top_franchise_id
FROM tiled LEFT JOIN leaders USING (chars, geohash) GROUP BY ALL
