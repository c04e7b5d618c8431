WITH printed AS (
    SELECT id, lat, lng FROM receipt_facts WHERE on_globe AND NOT (lat = 0 AND lng = 0)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lat, lng) = 1
),
middles AS (
    SELECT country, city, quantile_disc(lat, 0.5) AS lat, quantile_disc(lng, 0.5) AS lng
    FROM listings WHERE plausible GROUP BY ALL
)
SELECT id, country, city,
       if(plausible, l.lat, coalesce(p.lat, m.lat)) AS lat,
       if(plausible, l.lng, coalesce(p.lng, m.lng)) AS lng,
       CASE WHEN plausible THEN 'listed' WHEN p.lat IS NOT NULL THEN 'receipts'
            WHEN m.lat IS NOT NULL THEN 'city' ELSE 'none' END AS source
FROM listings l LEFT JOIN printed p USING (id) LEFT JOIN middles m USING (country, city)
