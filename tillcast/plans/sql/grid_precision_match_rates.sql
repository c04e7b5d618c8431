WITH grids AS (SELECT range::INTEGER AS places, pow(10, range) AS f FROM range(5)),
snapped AS (
    SELECT places, source, date,
           if(isnan(lat), 0, floor(lat * f + 0.5)) AS y, if(isnan(lng), 0, floor(lng * f + 0.5)) AS x
    FROM grids, (SELECT 'receipts' AS source, lat, lng, date FROM receipt_facts
                 UNION ALL SELECT 'weather', lat, lng, date FROM reading_facts)
    WHERE year(date) = 2022 AND lat IS NOT NULL AND lng IS NOT NULL
),
w AS (SELECT places, date, x, y, count(*) AS n FROM snapped WHERE source = 'weather' GROUP BY ALL)
SELECT places, count(source) AS receipt_rows, count(n) AS matched_rows,
       count(*) FILTER (n > 1) AS multi_matched_rows, coalesce(sum(n), 0)::BIGINT AS pairs
FROM grids
LEFT JOIN (FROM snapped WHERE source = 'receipts') USING (places)
LEFT JOIN w USING (places, date, x, y)
GROUP BY places
