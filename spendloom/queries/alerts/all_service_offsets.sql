-- The nine compared costs of each service, for every project and date that has any.
WITH floored AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY project_id, anomaly_date, service_description) = 1,
                         cost, greatest(cost, 0)) AS cost)
    FROM {{service_lookback}}
), mapped AS (
    SELECT project_id, anomaly_date, service_description, map(list(days_ago), list(cost)) AS costs
    FROM floored
    GROUP BY ALL
)
SELECT * EXCLUDE costs, ifnull(costs[0], 0) AS cost_target_date, ifnull(costs[1], 0) AS cost_1_day_ago,
       ifnull(costs[2], 0) AS cost_2_days_ago, ifnull(costs[3], 0) AS cost_3_days_ago,
       ifnull(costs[4], 0) AS cost_4_days_ago, ifnull(costs[7], 0) AS cost_7_days_ago,
       ifnull(costs[14], 0) AS cost_14_days_ago, ifnull(costs[21], 0) AS cost_21_days_ago,
       ifnull(costs[30], 0) AS cost_30_days_ago
FROM mapped
