SELECT project.id AS project_id, usage_month, coalesce(sum(cost), 0) AS total_cost, sum(net_cost) AS reporting_net_cost,
       total_cost + sum(fcud) AS net_of_commitments, total_cost + sum(all_credits) AS net_of_all_credits
FROM {{reported_items}}
GROUP BY 1, 2
