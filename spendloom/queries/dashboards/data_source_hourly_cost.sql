SELECT project_id, data_source, strftime(local_time, '%Y-%m-%d %H') AS usage_hour, count(*) AS line_items,
       coalesce(sum(cost), 0) AS total_cost, total_cost::DOUBLE / line_items AS cost_per_query
FROM {{dashboard_charges}}
GROUP BY 1, 2, 3
