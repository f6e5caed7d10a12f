SELECT project_id, data_source, sum(cost) AS total_cost, count(*) AS line_items,
       row_number() OVER (PARTITION BY project_id ORDER BY sum(cost) DESC, data_source NULLS LAST) AS cost_rank
FROM {{dashboard_charges}}
WHERE cost > 7
GROUP BY project_id, data_source
