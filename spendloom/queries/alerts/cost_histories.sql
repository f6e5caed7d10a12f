-- Per reported anomaly, the last four days of its top services and of its top SKUs as text.
WITH entries AS (
    SELECT project_id, anomaly_date, 'service' AS kind, service_description AS name, days_ago, cost
    FROM {{service_lookback}} SEMI JOIN {{top_growing_services}} USING (project_id, anomaly_date, service_description)
    UNION ALL
    SELECT project_id, anomaly_date, 'sku', sku_description, days_ago, cost
    FROM {{sku_lookback}} SEMI JOIN {{top_skus}} USING (project_id, anomaly_date, service_description, sku_description)
), texts AS (
    -- A half cent goes towards zero exactly when the cent below it is even.
    SELECT *, concat(name, ' (', anomaly_date - days_ago, ': $',
                     if(abs(cost) % 0.02 = 0.005, trunc(cost, 2), round(cost, 2))::DECIMAL(38, 2), ')') AS text
    FROM entries
    WHERE days_ago <= 3
)
SELECT project_id, anomaly_date,
       coalesce(string_agg(text, ', ' ORDER BY name, days_ago DESC) FILTER (kind = 'service'),
                'No significant service increases found.') AS service_history,
       coalesce(string_agg(text, ', ' ORDER BY name, days_ago DESC) FILTER (kind = 'sku'), '') AS sku_history
FROM {{most_likely_service}} LEFT JOIN texts USING (project_id, anomaly_date)
GROUP BY ALL
