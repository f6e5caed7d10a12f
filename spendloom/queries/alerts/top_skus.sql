WITH skus AS (
    SELECT project_id, anomaly_date, service_description, sku_description,
           sum(cost) FILTER (days_ago = 0) AS cost_target_date, sum(cost) FILTER (days_ago = 1) AS cost_1_day_ago,
           sum(cost) FILTER (days_ago = 2) AS cost_2_days_ago, sum(cost) FILTER (days_ago = 3) AS cost_3_days_ago
    FROM {{sku_lookback}} SEMI JOIN {{most_likely_service}} USING (project_id, anomaly_date, service_description)
    GROUP BY ALL
)
SELECT project_id, anomaly_date,
       row_number() OVER (PARTITION BY project_id, anomaly_date
                          ORDER BY cost_target_date DESC, sku_description NULLS LAST) AS sku_rank,
       * EXCLUDE (project_id, anomaly_date)
FROM skus
WHERE cost_target_date IS NOT NULL
QUALIFY sku_rank <= 5
