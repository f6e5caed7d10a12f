SELECT 'total_net_cost' AS input, min(cost) AS min, max(cost) AS max, median(cost) AS median,
       stddev_samp(cost) AS stddev, NULL::BIGINT AS category_count, count(*) - count(cost) AS null_count
FROM (SELECT total_net_cost::DOUBLE AS cost FROM {{training_series}})
UNION ALL
SELECT 'project_id', NULL, NULL, NULL, NULL, count(DISTINCT project_id), count(*) - count(project_id)
FROM {{training_series}}
UNION ALL
SELECT 'usage_start_date', NULL, NULL, NULL, NULL, count(DISTINCT usage_start_date), count(*) - count(usage_start_date)
FROM {{training_series}}
