SELECT r.id, r.cell_lat AS lat, r.cell_lng AS lng, r.date, r.receipt_rows,
       max(t.date) AS wthr_date, arg_max(t.avg_tmpr_c, t.date) AS avg_tmpr_c
FROM (SELECT id, cell_lat, cell_lng, date, count(*) AS receipt_rows FROM receipt_facts
      WHERE id IS NOT NULL AND date IS NOT NULL AND on_globe GROUP BY ALL) r
LEFT JOIN cell_temperatures t
    ON t.cell_lat = r.cell_lat AND t.cell_lng = r.cell_lng AND t.date BETWEEN r.date - 7 AND r.date
GROUP BY ALL
