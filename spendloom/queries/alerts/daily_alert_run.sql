SELECT project_id, anomaly_date, owner, most_likely_service, anomaly_id, status,
       total_net_cost AS actual_cost, forecast_upper_bound AS expected_spend
FROM {{handled_requests}} JOIN {{unalerted_anomalies}} USING (project_id, anomaly_date, owner)
