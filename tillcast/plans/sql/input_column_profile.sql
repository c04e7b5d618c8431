WITH cells AS (
    SELECT 'receipts' AS source, unnest(range(1, 13)) AS n,
           unnest([id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
                   (lat + 0e0)::TEXT, (lng + 0e0)::TEXT, receipt_id, date_time::TEXT,
                   (total_cost + 0e0)::TEXT, (discount + 0e0)::TEXT]) AS value
    FROM receipts
    UNION ALL
    SELECT 'weather', unnest(range(1, 7)),
           unnest([(lng + 0e0)::TEXT, (lat + 0e0)::TEXT, (avg_tmpr_c + 0e0)::TEXT,
                   wthr_date::TEXT, city, country])
    FROM weather
),
names AS (
    SELECT 'receipts' AS source, unnest(range(1, 13)) AS n,
           unnest(['id', 'franchise_id', 'franchise_name', 'restaurant_franchise_id', 'country',
                   'city', 'lat', 'lng', 'receipt_id', 'date_time', 'total_cost', 'discount'])
               AS column_name
    UNION ALL
    SELECT 'weather', unnest(range(1, 7)),
           unnest(['lng', 'lat', 'avg_tmpr_c', 'wthr_date', 'city', 'country'])
)
SELECT source, column_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM names
LEFT JOIN (SELECT source, n, value, count(*) AS copies FROM cells GROUP BY ALL) USING (source, n)
GROUP BY source, column_name
