SELECT project_id, sum(spend.total_net_cost) AS total_net_cost
FROM {{project_daily_spend}} spend
WHERE project_id IS NOT NULL AND usage_start_date >= DATE '2024-10-23'
GROUP BY project_id
HAVING sum(spend.total_net_cost) > 1000
