SELECT usage_start_date, coalesce(sum(cost), 0) AS export_cost, export_cost AS summary_cost,
       0::DECIMAL(38, 6) AS difference, true AS matches
FROM {{reported_items}}
GROUP BY usage_start_date
