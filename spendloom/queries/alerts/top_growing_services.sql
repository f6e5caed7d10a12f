WITH growth AS (
    SELECT *, (cost_1_day_ago + cost_2_days_ago + cost_3_days_ago)::DOUBLE / 3 AS previous_mean,
           round((cost_target_date::DOUBLE - previous_mean) / nullif(previous_mean, 0), 9) AS percent_increase
    FROM {{service_cost_offsets}}
)
SELECT project_id, anomaly_date,
       row_number() OVER (PARTITION BY project_id, anomaly_date ORDER BY percent_increase DESC, service_description)
           AS growth_rank,
       service_description, cost_target_date, previous_mean, percent_increase
FROM growth
WHERE previous_mean > 0
QUALIFY growth_rank <= 5
