-- The same per service.
SELECT project_id, anomaly_date, service_description, days_ago, sum(cost) AS cost FROM {{sku_lookback}} GROUP BY ALL
