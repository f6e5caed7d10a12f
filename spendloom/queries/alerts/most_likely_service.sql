SELECT * FROM {{likely_services}} SEMI JOIN {{parse_alert_calls}} USING (project_id, anomaly_date)
