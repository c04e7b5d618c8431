WITH days AS (
    SELECT id, date, bool_or(coalesce(avg_tmpr_c > 25, false)) AS is_hot
    FROM report_feed WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id, date
)
SELECT a.id, a.date + 1 AS gap_start, b.date - 1 AS gap_end,
       (b.date - a.date - 1)::INTEGER AS missing_days, a.is_hot AND b.is_hot AS likely_promo
FROM days a ASOF JOIN days b ON a.id = b.id AND a.date < b.date
WHERE missing_days > 0
