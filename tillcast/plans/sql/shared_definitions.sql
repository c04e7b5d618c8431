-- Named relations that every SQL file in this folder may use.
WITH RECURSIVE
-- Parquet statistics leave out NaN, and DuckDB concludes from them that there is none. Passing a
-- column through text hides its statistics.
receipts AS (
    SELECT * REPLACE (lat::TEXT::DOUBLE AS lat, lng::TEXT::DOUBLE AS lng,
        total_cost::TEXT::DOUBLE AS total_cost, discount::TEXT::DOUBLE AS discount)
    FROM main.receipts
),
weather AS (
    SELECT * REPLACE (lat::TEXT::DOUBLE AS lat, lng::TEXT::DOUBLE AS lng,
        avg_tmpr_c::TEXT::DOUBLE AS avg_tmpr_c)
    FROM main.weather
),
restaurants AS (
    SELECT * REPLACE (lat::TEXT::DOUBLE AS lat, lng::TEXT::DOUBLE AS lng) FROM main.restaurants
),
report_feed AS (SELECT * REPLACE (avg_tmpr_c::TEXT::DOUBLE AS avg_tmpr_c) FROM main.report_feed),
positions AS (
    SELECT lat, lng FROM receipts UNION SELECT lat, lng FROM weather
    UNION SELECT lat, lng FROM restaurants UNION SELECT lat, lng FROM restaurant_resends
),
-- Geohashes by their definition: halve both axes thirty times.
halvings (lat, lng, step, mid_lat, mid_lng, bits) AS (
    SELECT lat, lng, 0, 0e0, 0e0, 0::BIGINT FROM positions WHERE lat IS NOT NULL AND lng IS NOT NULL
    UNION ALL
    SELECT lat, lng, step + 1,
           mid_lat + if(lat >= mid_lat AND NOT isnan(lat), 45, -45) / pow(2, step),
           mid_lng + if(lng >= mid_lng AND NOT isnan(lng), 90, -90) / pow(2, step),
           bits * 4 + if(lng >= mid_lng AND NOT isnan(lng), 2, 0)
                    + if(lat >= mid_lat AND NOT isnan(lat), 1, 0)
    FROM halvings WHERE step < 30
),
geohashes AS (
    SELECT lat, lng,
           array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[1 + ((bits >> shift) & 31)]
                            FOR shift IN range(55, -1, -5)], '') AS long_geohash,
           left(long_geohash, 4) AS geohash
    FROM halvings WHERE step = 30
),
receipt_facts AS (
    SELECT *, date_time::DATE AS date,
           if(isnan(lat), 0, floor(lat * 100 + 0.5) / 100) AS cell_lat,
           if(isnan(lng), 0, floor(lng * 100 + 0.5) / 100) AS cell_lng,
           abs(lat) <= 90 AND abs(lng) <= 180 AS on_globe,
           if(isnan(total_cost), 0, TRY_CAST(ceil(total_cost / 10) AS INTEGER)) AS items_count,
           CASE WHEN items_count > 10 THEN 'Large' WHEN items_count > 3 THEN 'Medium'
               WHEN items_count > 1 THEN 'Small' WHEN items_count = 1 THEN 'Tiny'
               ELSE 'Erroneous' END AS order_size,
           total_cost - total_cost * discount AS real_total_cost
    FROM receipts
),
sales AS (
    SELECT * FROM receipt_facts
    WHERE total_cost > 0 AND total_cost <= 21474836470 AND discount BETWEEN 0 AND 1
),
reading_facts AS (
    SELECT *, wthr_date AS date,
           if(isnan(lat), 0, floor(lat * 100 + 0.5) / 100) AS cell_lat,
           if(isnan(lng), 0, floor(lng * 100 + 0.5) / 100) AS cell_lng,
           abs(lat) <= 90 AND abs(lng) <= 180 AS on_globe
    FROM weather
),
winning_revisions AS (
    FROM (SELECT * REPLACE (lat::TEXT::DOUBLE AS lat, lng::TEXT::DOUBLE AS lng,
              avg_tmpr_c::TEXT::DOUBLE AS avg_tmpr_c) FROM weather_revisions)
    QUALIFY row_number() OVER (
        PARTITION BY lat, lng, wthr_date ORDER BY issued_at DESC, revision_id DESC) = 1
),
revised_reading_facts AS (
    SELECT avg_tmpr_c, wthr_date AS date,
           if(isnan(lat), 0, floor(lat * 100 + 0.5) / 100) AS cell_lat,
           if(isnan(lng), 0, floor(lng * 100 + 0.5) / 100) AS cell_lng
    FROM (FROM weather ANTI JOIN winning_revisions USING (lat, lng, wthr_date)
          UNION ALL BY NAME FROM winning_revisions WHERE NOT withdrawn)
),
usable_readings AS (
    SELECT * FROM reading_facts
    WHERE on_globe AND date IS NOT NULL AND avg_tmpr_c BETWEEN -90 AND 60
),
cell_temperatures AS (
    SELECT cell_lat, cell_lng, date, max(avg_tmpr_c) AS avg_tmpr_c FROM usable_readings GROUP BY ALL
),
receipts_with_temperature AS (
    SELECT * FROM receipt_facts JOIN cell_temperatures USING (cell_lat, cell_lng, date)
    WHERE on_globe AND year(date) = 2022
),
listings AS (
    SELECT *, abs(lat) <= 90 AND abs(lng) <= 180 AS on_globe,
           on_globe AND NOT (lat = 0 AND lng = 0) AS plausible
    FROM restaurants
),
receipt_reading_pairs AS (
    SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
           r.cell_lat AS lat, r.cell_lng AS lng, r.receipt_id, r.date_time, r.total_cost,
           r.discount, r.date, w.avg_tmpr_c, w.cell_lat AS weather_lat, w.cell_lng AS weather_lng,
           w.country AS weather_country, w.city AS weather_city,
           r.items_count, r.real_total_cost, r.order_size
    FROM receipt_facts r JOIN reading_facts w USING (cell_lat, cell_lng, date)
    WHERE year(r.date) = 2022
),
report AS (
    SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
           r.cell_lat AS lat, r.cell_lng AS lng, r.date, w.avg_tmpr_c,
           count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
           count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
           count(*) FILTER (order_size = 'Small') AS small_orders,
           count(*) FILTER (order_size = 'Medium') AS medium_orders,
           count(*) FILTER (order_size = 'Large') AS large_orders,
           CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
               WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
               WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type
    FROM receipt_facts r JOIN reading_facts w USING (cell_lat, cell_lng, date)
    WHERE year(r.date) = 2022 AND w.avg_tmpr_c > 0
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
),
-- The report and the feed as they come back from CSV, where empty text is null.
written_report AS (
    SELECT nullif(r.id, '') AS id, nullif(r.franchise_id, '') AS franchise_id,
           nullif(r.franchise_name, '') AS franchise_name,
           nullif(r.restaurant_franchise_id, '') AS restaurant_franchise_id,
           nullif(r.country, '') AS country, nullif(r.city, '') AS city,
           r.cell_lat AS lat, r.cell_lng AS lng, r.date, w.avg_tmpr_c,
           count(*) FILTER (order_size = 'Erroneous') AS erroneous_orders_data,
           count(*) FILTER (order_size = 'Tiny') AS tiny_orders,
           count(*) FILTER (order_size = 'Small') AS small_orders,
           count(*) FILTER (order_size = 'Medium') AS medium_orders,
           count(*) FILTER (order_size = 'Large') AS large_orders,
           CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
               WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
               WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type
    FROM receipt_facts r JOIN reading_facts w USING (cell_lat, cell_lng, date)
    WHERE year(r.date) = 2022 AND w.avg_tmpr_c > 0
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
),
written_feed AS (
    SELECT * REPLACE (
        nullif(id, '') AS id, nullif(franchise_id, '') AS franchise_id,
        nullif(franchise_name, '') AS franchise_name,
        nullif(restaurant_franchise_id, '') AS restaurant_franchise_id,
        nullif(country, '') AS country, nullif(city, '') AS city,
        nullif(most_popular_order_type, '') AS most_popular_order_type,
        nullif(receipt_id, '') AS receipt_id, nullif(order_size, '') AS order_size)
    FROM report_feed
),
area_weather AS (
    SELECT nullif(r.id, '') AS id, nullif(r.franchise_id, '') AS franchise_id,
           nullif(r.franchise_name, '') AS franchise_name,
           nullif(r.restaurant_franchise_id, '') AS restaurant_franchise_id,
           nullif(r.country, '') AS country, nullif(r.city, '') AS city,
           r.lat, r.lng, r.geohash, w.avg_tmpr_c, w.wthr_date
    FROM (FROM restaurants JOIN geohashes USING (lat, lng)) r
    LEFT JOIN (FROM weather JOIN geohashes USING (lat, lng)) w USING (geohash)
),
-- Each delivered line's fields as text, and what each would be as a number or as a moment.
split_lines AS (
    SELECT *,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
           [if(f SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', TRY_CAST(f AS DOUBLE), NULL)
               FOR f IN fields] AS numbers,
           [if(f SIMILAR TO '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\dZ?)?',
               TRY_CAST(rtrim(f, 'Z') AS TIMESTAMP), NULL) FOR f IN fields] AS moments
    FROM (SELECT 'receipts' AS source, * FROM receipt_csv_lines
          UNION ALL SELECT 'weather', * FROM weather_csv_lines
          UNION ALL SELECT 'report', * FROM report_csv_lines)
),
data_lines AS (
    SELECT l.*, [lower(trim(name)) FOR name IN h.fields] AS names
    FROM split_lines l LEFT JOIN (FROM split_lines WHERE line_no = 1) h USING (source, file_name)
    WHERE l.line_no > 1 AND trim(l.line_text, ' ') != ''
),
delivered_receipts AS (
    SELECT file_name, line_no,
           fields[list_position(names, 'id')] AS id,
           fields[list_position(names, 'franchise_id')] AS franchise_id,
           fields[list_position(names, 'franchise_name')] AS franchise_name,
           fields[list_position(names, 'restaurant_franchise_id')] AS restaurant_franchise_id,
           fields[list_position(names, 'country')] AS country,
           fields[list_position(names, 'city')] AS city,
           numbers[list_position(names, 'lat')] AS lat,
           numbers[list_position(names, 'lng')] AS lng,
           fields[list_position(names, 'receipt_id')] AS receipt_id,
           moments[list_position(names, 'date_time')] AS date_time,
           numbers[list_position(names, 'total_cost')] AS total_cost,
           numbers[list_position(names, 'discount')] AS discount
    FROM data_lines WHERE source = 'receipts'
),
delivered_weather AS (
    SELECT file_name, line_no,
           numbers[list_position(names, 'lng')] AS lng,
           numbers[list_position(names, 'lat')] AS lat,
           numbers[list_position(names, 'avg_tmpr_c')] AS avg_tmpr_c,
           moments[list_position(names, 'wthr_date')]::DATE AS wthr_date,
           fields[list_position(names, 'city')] AS city,
           fields[list_position(names, 'country')] AS country
    FROM data_lines WHERE source = 'weather'
)
