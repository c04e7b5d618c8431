WITH listed AS (SELECT id, count(*) AS n FROM restaurants GROUP BY id),
printed AS (
    SELECT id, count(*) AS n, count(*) FILTER (NOT EXISTS (
        FROM restaurants l
        WHERE l.id = r.id AND (l.franchise_id, l.country, l.city, l.lat, l.lng)
            IS NOT DISTINCT FROM (r.franchise_id, r.country, r.city, r.lat, r.lng))) AS wrong
    FROM receipts r GROUP BY id
)
SELECT id, coalesce(listed.n, 0) AS listings, coalesce(printed.n, 0) AS receipt_rows,
       coalesce(wrong, 0) AS mismatched_rows,
       CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN printed.n IS NULL THEN 'no_receipts'
            WHEN wrong > 0 THEN 'mismatch' ELSE 'consistent' END AS status
FROM listed FULL JOIN printed USING (id) WHERE id IS NOT NULL
