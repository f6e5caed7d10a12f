SELECT project_id, anomaly_date, coalesce(logged_id, new_id) AS anomaly_id,
       if(logged_id IS NULL, 'No', 'Yes') AS anomaly_already_alerted, service AS most_likely_service_description,
       service_history AS top_service_increase_list
FROM {{cost_histories}} JOIN {{prior_log_entries}} USING (project_id, anomaly_date)
