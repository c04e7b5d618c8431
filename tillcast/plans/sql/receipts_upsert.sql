SELECT receipt_id, id, date_time, total_cost, discount,
       CASE WHEN arrival_no IS NULL THEN 'original'
            WHEN receipt_id IN (SELECT receipt_id FROM receipts) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (FROM receipts UNION ALL BY NAME FROM late_receipts)
WHERE receipt_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY receipt_id
    ORDER BY arrival_no DESC NULLS LAST, date_time DESC NULLS LAST, total_cost DESC NULLS LAST,
             discount DESC NULLS LAST, id DESC NULLS LAST) = 1
