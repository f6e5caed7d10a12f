-- One row per known project and day.
SELECT project_id, usage_start_date, max(project_name) AS project_name, sum(total_net_cost) AS total_net_cost
FROM {{project_daily_spend}}
WHERE project_id IS NOT NULL
GROUP BY ALL
