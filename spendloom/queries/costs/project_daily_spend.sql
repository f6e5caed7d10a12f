SELECT project.id AS project_id, project.name AS project_name, usage_start_date, sum(net_cost) AS total_net_cost
FROM {{reported_items}}
WHERE usage_start_date >= DATE '2024-09-18'
GROUP BY ALL
