WITH months AS (
    SELECT franchise_id, id, date_trunc('month', date_time)::DATE AS month_start,
           count(*) AS n, sum(real_total_cost) AS revenue
    FROM sales WHERE franchise_id IS NOT NULL AND id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months),
totals AS (
    SELECT franchise_id, month_start,
           count(*) FILTER (m.n > 0 AND e.n > 0) AS kept_count,
           count(*) FILTER (e.n IS NULL) AS gained_count,
           count(*) FILTER (m.n IS NULL) AS lost_count,
           coalesce(sum(m.revenue) FILTER (e.n > 0), 0) AS kept_revenue,
           coalesce(sum(m.revenue) FILTER (e.n IS NULL), 0) AS gained_revenue,
           coalesce(sum(e.revenue) FILTER (m.n > 0), 0) AS kept_previous_revenue,
           coalesce(sum(e.revenue) FILTER (m.n IS NULL), 0) AS lost_revenue,
           sum(m.n * (e.revenue / e.n)) AS expected
    FROM months m FULL JOIN earlier e USING (franchise_id, id, month_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (expected), expected / nullif(kept_previous_revenue, 0) AS traffic_index,
       kept_revenue / nullif(expected, 0) AS spend_index
FROM totals WHERE month_start <= (SELECT max(month_start) FROM months)
