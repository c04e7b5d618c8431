WITH monthly AS (
    SELECT country, franchise_id, date_trunc('month', date)::DATE AS month_start,
           sum(real_total_cost) AS revenue
    FROM sales WHERE date IS NOT NULL AND country IS NOT NULL AND franchise_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.country, m.month_start), 0)
           AS country_share,
       p.revenue AS previous_month_revenue, y.revenue AS year_ago_revenue
FROM monthly m
LEFT JOIN monthly p ON p.country = m.country AND p.franchise_id = m.franchise_id
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.country = m.country AND y.franchise_id = m.franchise_id
    AND y.month_start = m.month_start - INTERVAL 12 MONTH
