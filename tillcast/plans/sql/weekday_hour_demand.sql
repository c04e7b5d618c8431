SELECT franchise_id, weekday_no, hour_no, len(costs) AS order_count,
       costs[(len(costs) + 1) // 2] AS median_cost, costs[(9 * len(costs) + 9) // 10] AS p90_cost,
       len(costs) / sum(len(costs)) OVER (PARTITION BY franchise_id) AS week_share
FROM (SELECT franchise_id, isodow(date)::INTEGER AS weekday_no, hour(date_time)::INTEGER AS hour_no,
             list(total_cost ORDER BY total_cost) AS costs
      FROM receipt_facts WHERE year(date) = 2022 AND total_cost > 0 AND total_cost <= 21474836470
      GROUP BY ALL)
