SELECT * FROM {{all_service_offsets}} SEMI JOIN {{parse_alert_calls}} USING (project_id, anomaly_date)
